"""SimHash near-duplicate groups.

Every text gets a 64-bit fingerprint, and fingerprints that differ in few bits
are linked.  The search embeds a fingerprint as the bit counts of its 32
two-bit segments.  The Manhattan distance of two such vectors never exceeds
the number of differing bits, so it prunes safely.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import materialize, read_table

SEED = 42
MAX_BITS = 3
HALF = 0xFFFFFFFF
LOW_BITS = 0x55555555
SEGMENTS_PER_HALF = 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Only A-Z is lower-cased and only ASCII white space separates words.  A text
    with fewer words than a shingle counts as one shingle; one without words
    has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), SEED) for run in runs], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                 keep: Sequence[str] = ()) -> DataFrame:
    """``id``, the columns named in ``keep`` and ``fingerprint`` (long) for every row of ``docs``."""
    rows = docs.select(F.col(text_col).alias("_text"), F.col(id_col).cast("long").alias("id"), *keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(0)]
            yield pa.record_batch([*batch.columns[1:], pa.array(found, pa.int64())], names=["id", *keep, "fingerprint"])

    return rows.mapInArrow(run, T.StructType(rows.schema.fields[1:]).add("fingerprint", T.LongType()))


def segment_counts(fp: Column, half: int) -> Column:
    """The bit counts (0 to 2) of the 16 two-bit segments of one half, packed in two bits each."""
    bits = F.shiftrightunsigned(fp, 32 * half).bitwiseAND(F.lit(HALF))
    return bits - F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOW_BITS))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in 1 to ``max_bits`` (at most 3) bits.

    ``prints`` holds each ``fingerprint`` once.  With three differing bits, one
    half of the 32 segment counts has a Manhattan distance of at most 1.  So
    each fingerprint lies in one grid cell per half, and reaches for that cell
    and those one step up in one segment; of two neighbouring cells, one is a
    step up from the other.  The exact bit distance decides.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid join covers distances of 0 to 3 bits")
    halves = F.array(*(F.struct(F.lit(h).alias("half"), segment_counts(F.col("fingerprint"), h).alias("cell"))
                       for h in (0, 1)))
    cells = prints.select("fingerprint", F.inline(halves))
    steps = [F.when(F.shiftright("cell", 2 * i).bitwiseAND(F.lit(3)) < 2, F.col("cell") + F.lit(1 << (2 * i)))
             for i in range(SEGMENTS_PER_HALF)]
    reach = cells.select(F.col("fingerprint").alias("b"), "half", F.col("cell").alias("home"),
                         F.explode(F.array_compact(F.array("cell", *steps))).alias("cell"))
    return (reach.join(cells, ["half", "cell"])
            .where(F.bit_count(F.col("b").bitwiseXOR(F.col("fingerprint"))) <= max_bits)
            .where((F.col("home") != F.col("cell")) | (F.col("b") < F.col("fingerprint")))
            .select(F.col("fingerprint").alias("a"), "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          max_bits: int = MAX_BITS, keep: Sequence[str] = ()) -> DataFrame:
    """``id``, the columns named in ``keep`` and ``fingerprint, component, group`` for every row of ``docs``.

    ``component`` is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` bits.  Rows with equal fingerprints, such as exact
    copies and all texts without words, are folded into one before the search,
    so a large group of copies costs one row.  A null id is kept and gets the
    component of its group (null if no row there has an id).  ``group``, one of
    the group's fingerprints, also tells such groups apart.  Other columns are ignored.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words, keep), "fingerprints")
    once = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    groups = connected_components(close_pairs(once, max_bits)).withColumnRenamed("node", "fingerprint")
    joined = once.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = joined.groupBy("component").agg(F.min("first").alias("smallest"))
    members = materialize(joined.join(lowest, "component").select(
        "fingerprint", "smallest", F.col("component").alias("group")), "fingerprint-groups")
    return (prints.join(members, "fingerprint")
            .select("id", *keep, "fingerprint", F.col("smallest").alias("component"), "group"))


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: exactly one row of each group stays.

    It is the one with the smallest id; null ids come last, and texts that share
    an id are told apart by their hash.  Of rows that repeat both id and text,
    any one stays.
    """
    text_key = F.xxhash64(text_col)
    groups = near_duplicate_groups(docs.withColumn("_key", text_key), id_col, text_col, shingle_words, max_bits, ["_key"])
    place = F.struct(F.col("id").isNull().alias("unnamed"), F.coalesce("id", F.lit(0)).alias("id"), "_key")
    rows = groups.groupBy("group", F.col("id").alias("_id"), "_key", place.alias("_place")).agg(F.count("*").alias("_rows"))
    first = groups.groupBy("group").agg(F.min(place).alias("_lowest"))
    stays = F.col("_place") == F.col("_lowest")
    # Rows that go, and those that stay only once.
    copies = materialize(rows.join(first, "group").where(~stays | (F.col("_rows") > 1)).select(
        "_id", "_key", stays.alias("_stays")), "later-copies")
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_id")) & (text_key == F.col("_key"))
    repeated = docs.join(copies.where("_stays"), same, "left_semi").withColumn("_key", text_key)
    return docs.join(copies, same, "left_anti").unionByName(
        repeated.dropDuplicates([id_col, "_key"]).select(docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
