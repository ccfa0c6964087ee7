"""Delivered CSV feeds: semicolon-separated, with a header row.

Each feed has its own character set and business-date format
(``schemas.FeedSpec``).  Columns bind by header name whatever their case or
order; extra columns are ignored; empty fields are NULL; quoted fields may hold
line breaks.  Every value is
read as text and cast by name, so a value that does not parse becomes NULL
and is caught by validation (``bad_value`` rules) instead of shifting
columns.  The line order of the delivery is kept in a ``line_seq`` column so
that "the last line of a key wins" holds for CSV loads too.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.functions.columns import parse_date
from ledgerlens.sources.csv_records import LINE_SEQ, read_records

BOM = "\ufeff"
# Sequence numbers per numbering bucket when lines are put in feed order.
SEQ_BUCKET = 1 << 20
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


def normalize_header(name: str) -> str:
    return name.lstrip(BOM).strip().lower()


def read_header(spark: SparkSession, path: str, encoding: str) -> tuple[bytes, list[str]]:
    """The first line of a delivered file, and the column names in it."""
    first = (spark.read.option("lineSep", "\n").text(path).where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("value").cast("binary")).first())
    if first is None:
        raise ValueError(f"{path}: no header line")
    line = bytes(first[0]).removesuffix(b"\r")
    return line, [normalize_header(n) for n in next(csv.reader([line.decode(encoding)], delimiter=";"))]


def read_raw(spark: SparkSession, path: str, spec: schemas.FeedSpec) -> DataFrame:
    """All fields as text under their lower-cased headers, the delivery's line order, and ``_bad`` for broken lines.

    A line is broken if it holds bytes that can't be decoded, a quote that never
    ends, or another number of fields than the header.
    """
    header, names = read_header(spark, path, spec.encoding)
    records = read_records(spark, path).where(
        (F.col(f"{LINE_SEQ}.file_block_start") != 0) | (F.col("record") != F.lit(header))).where(F.length("record") > 0)
    text = F.decode("record", spec.encoding) if spec.encoding != "UTF-8" else F.col("record").cast("string")
    fields = ", ".join(f"c{i} string" for i in range(len(names)))
    parsed = F.from_csv(F.make_valid_utf8(text), f"{fields}, _malformed string", CSV_OPTIONS)
    bad = ~F.col("closed") | ~F.is_valid_utf8(text) | F.col("_f._malformed").isNotNull()
    return records.withColumn("_f", parsed).select(
        *[F.nullif(F.col(f"_f.c{i}"), F.lit("")).alias(n) for i, n in enumerate(names)], LINE_SEQ, bad.alias("_bad"))


def _typed(raw: Column, f: T.StructField, spec: schemas.FeedSpec) -> Column:
    if isinstance(f.dataType, T.DateType):
        return parse_date(raw, spec.date_format)
    if isinstance(f.dataType, T.DecimalType):
        # A value with more decimals than its column is refused, not rounded.
        value = raw.try_cast(f.dataType)
        return F.when(value == raw.try_cast(T.DecimalType(38, 18)), value)
    return raw.try_cast(f.dataType)


def read_feed_csv(spark: SparkSession, path: str, spec: schemas.FeedSpec,
                  schema: T.StructType | None = None) -> tuple[DataFrame, dict[str, Column]]:
    """The feed as typed rows plus ``line_seq``, and its ``bad_value`` rule.

    ``schema`` (default: the detail table's) lists the columns to bind.  A
    required column missing from the header raises; a missing optional
    column is NULL.  The returned rule marks lines where a present field did
    not parse.
    """
    schema = schema or spec.schema
    raw = read_raw(spark, path, spec)
    present = set(raw.columns)
    missing = [c for c in spec.required if c not in present]
    if missing:
        raise ValueError(f"{spec.feed}: missing required columns {missing}")
    cols, bad = [], [F.col("_bad")]
    for f in schema.fields:
        if f.name in present:
            value = _typed(F.col(f.name), f, spec)
            bad.append(F.col(f.name).isNotNull() & value.isNull())
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    typed = raw.select(*cols, F.col(LINE_SEQ), F.greatest(*bad).alias("_bad"))
    return typed, {"bad_value": F.col("_bad")}


def with_position(df: DataFrame, order: str, bucket: Column, row: Column | None = None) -> DataFrame:
    """Add ``pos``, the 0-based rank of each row by ``order``, without one global task.

    ``bucket`` must be ordered consistently with ``order`` (every row of a
    smaller bucket comes first).  Rows are numbered inside their bucket, and
    each bucket's offset is the running count of the buckets before it,
    computed over one small row per bucket.  ``row`` is a number that rises
    with ``order`` inside a bucket; where it leaves no number out, it gives the
    rank itself and the rows need no shuffle.
    """
    tagged = df.withColumn("_bucket", bucket).withColumn("_at", F.lit(None).cast("long") if row is None else row)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_first"), F.max("_at").alias("_last")) \
        .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if row is not None:
        found = buckets.collect()  # one row per file block
        buckets = df.sparkSession.createDataFrame(found, buckets.schema)
        if all(b["_last"] - b["_first"] + 1 == b["_n"] for b in found):
            return (tagged.join(F.broadcast(buckets), "_bucket").withColumn("pos", F.col("_offset") + F.col("_at") - F.col("_first"))
                    .drop("_bucket", "_at", "_n", "_first", "_last", "_offset"))
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)) - 1)
    return (local.join(F.broadcast(buckets.select("_bucket", "_offset")), "_bucket")
            .withColumn("pos", F.col("_offset") + F.col("_local")).drop("_bucket", "_at", "_local", "_offset"))


def compare_in_order(read: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``row_count`` of ``read`` and ``matches``, true when both hold equal rows
    (NULLs equal) at every position ``pos``."""
    a = read.select("pos", F.lit(True).alias("_in_a"), *[F.col(c).alias(f"a_{c}") for c in columns])
    b = table.select("pos", *[F.col(c).alias(f"b_{c}") for c in columns])
    equal = F.lit(True)
    for c in columns:
        equal = equal & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    return a.join(b, "pos", "full").agg(
        F.count("_in_a").alias("row_count"),
        F.coalesce(F.min(equal.cast("int")), F.lit(1)).cast("boolean").alias("matches"))


def feed_file_report(spark: SparkSession, files: dict[str, str], folder: str) -> DataFrame:
    """Read each delivered CSV and compare it with the feed table it was cut from.

    ``files`` maps feed names (``balance_feed`` ...) to CSV paths; ``folder``
    holds the feed tables.  One row per feed: lines read and whether they
    equal the table's rows (without ``feed_seq``) in line order.  A table
    without ``feed_seq`` is taken in its stored order.
    """
    from ledgerlens.sources.feeds import read_feed

    out = None
    for feed, path in files.items():
        spec = schemas.FEED_BY_NAME[feed]
        table = read_feed(spark, folder, feed)
        schema = T.StructType([f for f in table.schema.fields if f.name != "feed_seq"])
        typed, _ = read_feed_csv(spark, path, spec, schema)
        if "feed_seq" in table.columns:
            table = with_position(table, "feed_seq", F.floor(F.col("feed_seq") / F.lit(SEQ_BUCKET)))
        else:
            # Stored order: the id's upper bits are the scan partition, its lower bits the row in it.
            table = table.withColumn("_row", F.monotonically_increasing_id())
            table = with_position(table, "_row", F.shiftright("_row", 33), F.col("_row"))
        place = F.col(LINE_SEQ)
        block = F.struct(place.getField("file_path"), place.getField("file_block_start"))
        typed = with_position(typed, LINE_SEQ, block, place.getField("row"))
        one = compare_in_order(typed, table, schema.fieldNames()).select(
            F.lit(feed).alias("feed"), "row_count", "matches")
        out = one if out is None else out.unionByName(one)
    return out


class FeedFiles:
    """The six delivered CSV files of a folder, named after their feeds."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def lines(self, table: str) -> tuple[DataFrame, dict[str, Column]]:
        """A detail table's delivered lines with ``line_seq``, and the rule for values that can't be read."""
        spec = schemas.FEEDS[table]
        return read_feed_csv(self.spark, f"{self.folder}/{spec.feed}.csv", spec)
