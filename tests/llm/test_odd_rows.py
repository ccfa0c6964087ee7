"""Every document operator gives a defined result on odd rows and on an empty table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, language, licences, packing, privacy, sharding, simhash

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
OPERATORS = {
    "tokens": lambda d: bpe.encode_and_decode(d, f"{TOKENIZERS}/byte_bpe_50k.json"),
    "languages": language.identify_languages,
    "pieces": lambda d: packing.pack_documents(d, f"{TOKENIZERS}/word_bpe_49k.json").where("piece = 0"),
    "copies": simhash.near_duplicate_groups,
    "privacy": privacy.personal_data,
    "sanitised": privacy.sanitise,
    "shards": lambda d: sharding.assign_shards(d, "doc_id"),
    "licences": lambda d: licences.scan_licences(d.select(F.col("doc_id").cast("string").alias("path"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(odd_documents, name):
    assert OPERATORS[name](odd_documents).count() == odd_documents.count()
    assert OPERATORS[name](odd_documents.limit(0)).count() == 0


def test_filters_keep_documents_columns(odd_documents):
    kept = language.keep_identified(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7, 8, 9, None}
    first = simhash.keep_first_copies(odd_documents)
    assert first.columns == odd_documents.columns
    # Texts 1 and 2 have no words, 4 and 5 are equal.
    assert {r.doc_id for r in first.collect()} == {1, 3, 4, 6, 7, 8, 9, None}
