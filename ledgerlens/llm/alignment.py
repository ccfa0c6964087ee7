"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text spell the same bytes.  ``merge_asof`` finds, for
the start of every token, the other side's token that covers it; both directions
together give all overlapping pairs.  Where an overlapping pair ends at the same
byte, a group ends: the smallest pieces of text that both sides cut out alike.
Every pair of tokens in a group counts as linked.

Texts are encoded in blocks of a bounded number of characters.  How many
documents link a pair of ids is counted over the corpus from each block's own
pairs, and the counts go back to the block that asked for them, so neither the
single links nor all pairs are ever in one place.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import WordIds, byte_letters, split_words, text_blocks
from ledgerlens.llm.storage import materialize, read_table

CHARS_AT_ONCE = 1_000_000
# A pair of ids as one number; both vocabularies have fewer ids than this.
PAIR = 1 << 17


class Side:
    """One tokenizer: the ids of texts, and the bytes of its tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path.endswith(".model"):
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            self.prefix = ""  # the model adds the space itself
            self.bytes = [self._piece_bytes(model.id_to_piece(i)) for i in range(model.get_piece_size())]
        else:
            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            # Words are encoded independently of each other, so each frequent one is encoded once.
            word_ids = WordIds(lambda words: [np.array(e.ids, dtype="<u4").tobytes() for e in
                                              tokenizer.encode_batch_fast(words, add_special_tokens=False)])
            self.encode = lambda texts: [np.frombuffer(ids, dtype="<u4").tolist()
                                         for ids in word_ids.encode([split_words(t) for t in texts])]
            self.prefix = " "
            byte_of = {letter: b for b, letter in enumerate(byte_letters())}
            tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
            self.bytes = [bytes(byte_of.get(c, 32) for c in t) for t in tokens]
        self.lengths = np.array([len(b) for b in self.bytes])

    @staticmethod
    def _piece_bytes(piece: str) -> bytes:
        code = re.fullmatch(r"<0x([0-9A-F]{2})>", piece)
        return bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode()


@cache
def side(path: str) -> Side:
    """The worker's tokenizer for a file, loaded once."""
    return Side(path)


def tokens_of(texts: list[str], s: Side) -> list[list[int]]:
    """Ids of each text after a space; none where the tokens do not spell exactly the space and the text."""
    ids = s.encode([s.prefix + t for t in texts])
    return [i if b"".join(map(s.bytes.__getitem__, i)) == b" " + t.encode("utf-8", "surrogatepass") else []
            for i, t in zip(ids, texts)]


def token_table(ids: list[list[int]], s: Side) -> pd.DataFrame:
    """``doc, id, start, end``: every token with its bytes' place in the joined texts of the block."""
    flat = np.concatenate([np.zeros(0, dtype=np.int64), *[np.array(doc, dtype=np.int64) for doc in ids if doc]])
    ends = np.cumsum(s.lengths[flat]) if len(flat) else flat
    docs = np.repeat(np.arange(len(ids)), [len(doc) for doc in ids])
    return pd.DataFrame({"doc": docs, "id": flat, "start": ends - s.lengths[flat], "end": ends})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Rows of ``a`` and ``b`` whose bytes overlap, as ``at_a, at_b``.

    Places count through all texts of the block, so a start also stands for its document.
    """
    sides = [pd.DataFrame({"start": t["start"], f"at_{n}": np.arange(len(t))}) for t, n in ((a, "a"), (b, "b"))]
    both = pd.concat([pd.merge_asof(x, y, on="start")[["at_a", "at_b"]] for x, y in (sides, sides[::-1])])
    return both[~(both["at_a"] * len(b) + both["at_b"]).duplicated()]


def counted_ids(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``group, id, times``: the different ids of each group, in group order, and how often each stands there."""
    key = group * PAIR + ids
    if (np.bincount(group) > 1).any():
        key, times = np.unique(key, return_counts=True)
    else:
        times = np.ones(len(key), dtype=np.int64)
    return key // PAIR, key % PAIR, times


def linked_ids(group_docs: np.ndarray, a: tuple, b: tuple) -> pd.DataFrame:
    """``doc, pair, times``: every pair of ids that share a group, and how many token pairs that makes in each text."""
    (group_a, id_a, times_a), (group_b, id_b, times_b) = a, b
    sizes = np.bincount(group_b, minlength=len(group_docs))
    first = np.cumsum(sizes) - sizes
    partners = sizes[group_a]
    at_a = np.repeat(np.arange(len(group_a)), partners)
    at_b = np.arange(len(at_a)) - np.repeat(np.cumsum(partners) - partners - first[group_a], partners)
    pair, times = id_a[at_a] * PAIR + id_b[at_b], times_a[at_a] * times_b[at_b]
    doc = group_docs[group_a[at_a]]
    order = np.argsort(doc * PAIR * PAIR + pair)
    doc, pair, times = doc[order], pair[order], times[order]
    starts = np.flatnonzero(np.append(True, (np.diff(doc) != 0) | (np.diff(pair) != 0)))
    return pd.DataFrame({"doc": doc[starts], "pair": pair[starts], "times": np.add.reduceat(times, starts)})


def align(texts: list[str | None], path_a: str, path_b: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Per text: token, group and link counts and the digest of its groups; and ``doc, pair, times``, its linked ids."""
    sides = side(path_a), side(path_b)
    filled = [i for i, t in enumerate(texts) if t]
    encoded = [tokens_of([texts[i] for i in filled], s) for s in sides]
    ids_a, ids_b = [[[] for _ in texts] for _ in range(2)]
    for i, x, y in zip(filled, *encoded):
        if x and y:
            ids_a[i], ids_b[i] = x, y
    a, b = token_table(ids_a, sides[0]), token_table(ids_b, sides[1])
    stats = pd.DataFrame({"n_a": [len(x) for x in ids_a], "n_b": [len(x) for x in ids_b], "n_groups": 0, "n_links": 0,
                          "groups_sha256": ""})
    if a.empty:
        return stats, pd.DataFrame({"doc": [], "pair": [], "times": []}, dtype=np.int64)
    over, end_a, end_b = overlaps(a, b), a["end"].to_numpy(), b["end"].to_numpy()
    ends = end_a[over["at_a"]]
    group_ends = np.sort(ends[ends == end_b[over["at_b"]]])
    group_a, group_b = np.searchsorted(group_ends, end_a), np.searchsorted(group_ends, end_b)
    group_docs = a["doc"].to_numpy()[np.searchsorted(end_a, group_ends)]
    stats["n_groups"] = np.bincount(group_docs, minlength=len(texts))
    links = np.zeros(len(texts), dtype=np.int64)
    np.add.at(links, group_docs, np.bincount(group_a) * np.bincount(group_b))
    stats["n_links"] = links

    # Both sides' tokens in group order, each named with the mark that follows it: "," or at its side's end "|" or ";".
    group = np.concatenate([group_a * 2, group_b * 2 + 1])
    order = np.argsort(group, kind="stable")
    group, ids = group[order], np.concatenate([a["id"], b["id"]])[order]
    mark = np.where(np.append(np.diff(group) != 0, True), 1 + group % 2, 0)
    names = token_names(max(len(s.bytes) for s in sides))[mark, ids].tolist()
    cuts = np.cumsum(stats["n_a"] + stats["n_b"]).tolist()
    stats["groups_sha256"] = [hashlib.sha256("".join(names[x:y])[:-1].encode()).hexdigest() if y > x else ""
                              for x, y in zip([0, *cuts], cuts)]
    return stats, linked_ids(group_docs, *[counted_ids(g, t["id"].to_numpy()) for g, t in ((group_a, a), (group_b, b))])


@cache
def token_names(size: int) -> np.ndarray:
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], dtype=object)


STATS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


def aligned_documents(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, the counts of ``align``, ``n_best`` and ``count_sum`` for every row.

    A pair's count is the number of rows whose texts link it.  ``n_best`` counts
    the links whose pair has the highest count of all pairs with its first id,
    ties included; ``count_sum`` adds up the counts of all links.

    Null and empty texts, and texts that one side can't spell byte by byte, have
    no tokens: zeros and an empty digest.  Repeated rows and ids, null ids
    included, each keep their own row and count on their own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in text_blocks(batch.column(1), CHARS_AT_ONCE):
                stats, links = align(texts, path_a, path_b)
                cuts = pa.array(np.searchsorted(links["doc"], np.arange(len(texts) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(cuts, pa.array(links[c].to_numpy(), pa.int64())) for c in ("pair", "times")]
                yield pa.record_batch(
                    [batch.column(0).slice(done, len(texts)), pa.array(np.full(len(texts), block)),
                     *[pa.array(stats[c]) for c in stats], *lists], names=["id", "block", *stats, "pairs", "times"])
                done, block = done + len(texts), block + 1

    kind = docs.schema[id_col].dataType.simpleString()
    encoded = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"id {kind}, block bigint, {STATS}, pairs array<bigint>, times array<bigint>"), "aligned-documents")
    # One row per block and pair: far fewer than links, and all that is shuffled by pair.
    asked = materialize(encoded.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(
        F.count(F.lit(1)).alias("documents")), "linked-pairs")
    counts = asked.groupBy("pair").agg(F.sum("documents").alias("count"))
    first_id = F.floor(F.col("pair") / PAIR)
    best = counts.groupBy(first_id.alias("first_id")).agg(F.max("count").alias("highest"))
    known = counts.withColumn("first_id", first_id).join(best, "first_id").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.select("block", "pair").join(known, "pair")

    def add_up(rows: pa.Table, answer: pa.Table) -> pa.Table:
        known_pairs, count, is_best = (answer[c].to_numpy() for c in ("pair", "count", "best"))
        order = np.argsort(known_pairs)
        pairs, times = (rows[c].combine_chunks() for c in ("pairs", "times"))
        sizes = np.diff(pairs.offsets.to_numpy())
        times = times.flatten().to_numpy()
        sums = np.zeros((2, len(sizes)), dtype=np.int64)
        if len(order):
            at = order[np.searchsorted(known_pairs, pairs.flatten().to_numpy(), sorter=order)]
            owner = np.repeat(np.arange(len(sizes)), sizes)
            for total, value in zip(sums, (is_best[at], count[at])):
                np.add.at(total, owner, value * times)
        out = rows.select(["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        return out.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return encoded.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, f"id {kind}, {STATS}, n_best bigint, count_sum bigint")


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a word-piece vocabulary cut every document, and how common its links are."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return aligned_documents(read_table(spark, folder, "documents"), *paths).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
