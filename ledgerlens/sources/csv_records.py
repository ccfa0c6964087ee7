"""CSV records whose quoted fields may hold line breaks, read in parallel.

Spark reads a CSV file either split in blocks, one record per line, or whole in
one task.  Delivered feeds need both: large files, and names with line breaks in
them.  Whether a line break ends a record depends on the number of quotes before
it in the file: after an odd number it stands inside a quoted field.  So one
pass counts each block's quotes; their running sum, over one small row per
block, tells which blocks start inside a quoted field; and a second pass cuts
every block into records on its own.  A record that reaches over a block border
comes out in pieces, which are joined at the end.  Files without such line
breaks skip the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SEQ = "line_seq"
PLACE = "struct<file_path: string, file_block_start: bigint, row: bigint>"
# Kinds of pieces: a whole record, the start of one that reaches into the next block, a further part of it, its end.
WHOLE, START, PART, END = range(4)
PIECES = f"record binary, {LINE_SEQ} {PLACE}, piece int"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of ``path`` as bytes (``record``), in order of ``line_seq``; ``closed`` is false if a quote never ends.

    Line breaks inside quoted fields are kept as they are.  A carriage return
    before the end of a record belongs to the line end and is dropped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").cast("binary").alias("record"),
        F.struct(F.col("_metadata.file_path").alias("file_path"),
                 F.col("_metadata.file_block_start").alias("file_block_start"),
                 F.monotonically_increasing_id().alias("row")).alias(LINE_SEQ))
    quotes = F.length("record") - F.length(F.replace(F.col("record").cast("string"), F.lit('"')).cast("binary"))
    blocks = lines.groupBy(f"{LINE_SEQ}.file_path", f"{LINE_SEQ}.file_block_start").agg(
        F.sum(quotes).alias("quotes"), F.max(quotes % 2).alias("odd"))
    before = Window.partitionBy("file_path").orderBy("file_block_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file block (128 MB by default) that has a line with an odd number of quotes or starts in a field.
    broken = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1) \
        .where(F.col("inside") | (F.col("odd") == 1)).select("file_path", "file_block_start", "inside").collect()
    if broken:
        inside = {(b["file_path"], b["file_block_start"]) for b in broken if b["inside"]}
        pieces = lines.mapInArrow(lambda batches: _cut_records(batches, inside), PIECES)
        whole = pieces.where(F.col("piece") == WHOLE).select("record", LINE_SEQ, F.lit(True).alias("closed"))
        lines = whole.unionByName(_join_pieces(pieces.where(F.col("piece") != WHOLE)))
    else:
        lines = lines.withColumn("closed", F.lit(True))
    carriage_return = F.substring("record", -1, 1) == F.lit(b"\r")
    return lines.withColumn("record", F.when(carriage_return, F.expr("substring(record, 1, length(record) - 1)"))
                            .otherwise(F.col("record")))


def _join_pieces(pieces: DataFrame) -> DataFrame:
    """Put the pieces of records that reach over block borders together (at most two pieces per block)."""
    upto = Window.partitionBy(f"{LINE_SEQ}.file_path").orderBy(LINE_SEQ).rowsBetween(Window.unboundedPreceding, 0)
    start = F.last(F.when(F.col("piece") == START, F.col(LINE_SEQ)), ignorenulls=True).over(upto)
    parts = F.array_sort(F.collect_list(F.struct(LINE_SEQ, "piece", F.col("record").cast("string").alias("text"))))
    return (pieces.withColumn("start", start).groupBy("start").agg(parts.alias("parts"))
            .select(F.array_join("parts.text", "\n").cast("binary").alias("record"), F.col("start").alias(LINE_SEQ),
                    (F.element_at("parts", -1)["piece"] == END).alias("closed")))


def _cut_records(batches: Iterator[pa.RecordBatch], inside: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Cut the lines of each block, which come in file order, into records; ``inside`` blocks start in a field."""
    block, held, place, kind = None, [], None, WHOLE  # the open record's lines, its place and what it is so far
    for batch in batches:
        lines, places = batch.columns
        odd = np.asarray(pc.count_substring(lines, b'"')) % 2 == 1
        blocks = {(f, b) for f in places.field(0).unique().to_pylist() for b in places.field(1).unique().to_pylist()}
        if not held and not odd.any() and not blocks & inside:
            yield _pieces(lines, places, pa.array(np.full(len(lines), WHOLE, np.int32)))
            continue
        out = []
        for line, where, flips in zip(lines.to_pylist(), places.to_pylist(), odd):
            here = (where["file_path"], where["file_block_start"])
            if here != block:
                if held:
                    out.append((b"\n".join(held), place, kind))
                block, held = here, []
                if here in inside:
                    held, place, kind = [line], where, PART
                    if flips:
                        out.append((line, where, END))
                        held = []
                    continue
            if held:
                held.append(line)
                if flips:
                    out.append((b"\n".join(held), place, WHOLE if kind == START else END))
                    held = []
            elif flips:
                held, place, kind = [line], where, START
            else:
                out.append((line, where, WHOLE))
        if out:
            yield _pieces(*zip(*out))
    if held:
        yield _pieces([b"\n".join(held)], [place], [kind])


def _pieces(records, places, kinds) -> pa.RecordBatch:
    place = pa.struct([("file_path", pa.string()), ("file_block_start", pa.int64()), ("row", pa.int64())])
    return pa.RecordBatch.from_arrays(
        [a if isinstance(a, pa.Array) else pa.array(a, t)
         for a, t in ((records, pa.binary()), (places, place), (kinds, pa.int32()))], names=["record", LINE_SEQ, "piece"])
