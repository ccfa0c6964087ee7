"""The stages of the corpus pipeline over a small table with odd rows, made up for the test."""

from __future__ import annotations

import corpus_pipeline
from ledgerlens.llm import simhash
from ledgerlens.session import fresh_dir

# Each about something else, so that none is a near copy of another.
TEXTS = ["the river rose over night and took the old bridge with it", "bake the bread until its crust sounds hollow",
         "seven judges heard the appeal in an almost empty room", "copper wires carry the signal down to the harbour"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark):
    rows = [(1, TEXTS[0]), (2, TEXTS[0]), (2, TEXTS[1]), (3, TEXTS[2]), (3, TEXTS[2]), (None, TEXTS[3]), (None, TEXTS[3]),
            (4, None), (4, "write to jo@mail.example about the tickets"), (5, ""), (6, "12 34 !!")]
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    rows = simhash.keep_first_copies(documents(spark).where("length(text) > 30")).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in rows)) == sorted(
        [(1, TEXTS[0]), (2, TEXTS[1]), (3, TEXTS[2]), (0, TEXTS[3]), (4, "write to jo@mail.example about the tickets")])


def test_stages_keep_every_clean_text_once(spark, monkeypatch):
    folder = fresh_dir(spark, "corpus")
    documents(spark).write.parquet(f"{folder}/documents.parquet")
    kept = {}

    def watched(name, stage):
        def run(spark, docs, sf_dir):
            kept[name] = docs
            return stage(spark, docs, sf_dir)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder).collect()
    assert kept["drop_near_copies"].count() == 8  # without the null text, the empty one and the one without letters
    last = kept["pack_sequences"]
    assert last.columns == documents(spark).columns
    texts = [r.text for r in last.collect()]
    assert set(TEXTS) < set(texts) and len(texts) == 5 and not any("jo@mail.example" in t for t in texts)
    assert len(packed) == 5 and len({r.sequence_id for r in packed}) == 1
    assert sorted(r.offset for r in packed)[0] == 0
