"""Stored tables: the detail layer ``ds``, the marts ``dm`` and the run log ``logs``.

Each table is a folder under one warehouse root, named after the table
(``ds.ft_posting_f`` lives in ``<root>/ds/ft_posting_f``).  It holds complete
versions of the table's Parquet files and, in ``_published``, one empty marker
file per finished version; the newest marker names the version readers see.
Replacing a whole table writes a new version beside the old one and publishes
it last, so a write that fails halfway changes nothing for readers, and new
contents may be computed from the table itself.

Daily marts are partitioned by business date and the report by its period.  A
job that replaces one day or one period rewrites only those partitions of the
current version, and readers that filter on the date read only those folders.
Such a replacement is not atomic across partitions; the jobs can be run again
after a stop.  One writer per table is assumed.

Superseded versions are kept (``superseded`` lists them); delete them when no
reader needs them any more.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import schemas
from ledgerlens.session import fresh_dir

TABLE_SCHEMAS: dict[str, T.StructType] = {
    **{name: spec.schema for name, spec in schemas.FEEDS.items()},
    **schemas.MART_SCHEMAS,
    schemas.RUN_LOG: schemas.RUN_LOG_SCHEMA,
    schemas.MART_PROGRESS: schemas.MART_PROGRESS_SCHEMA,
    schemas.POSTING_DELIVERIES: schemas.POSTING_DELIVERIES_SCHEMA,
    schemas.POSTINGS: schemas.STORED_POSTING_SCHEMA,
}
TABLE_PARTITIONS: dict[str, tuple[str, ...]] = {
    **{name: spec.partition_by for name, spec in schemas.FEEDS.items()},
    **schemas.MART_PARTITIONS,
}


# Partition files that one task keeps open; rows of further partitions are sorted first.
OPEN_FILES = 128


# Bytes of files that one task reads where it sums rows before they are shuffled.
SUMMED_BYTES = 16 * 2**20


@contextmanager
def _setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def open_partition_files(spark: SparkSession, files: int = OPEN_FILES):
    """Let the writes of this block keep the files of several partitions open instead of sorting their rows by partition."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", files)


def small_scans(spark: SparkSession, size: int = SUMMED_BYTES):
    """Let the tasks of this block read at most ``size`` bytes of files each.

    Posting files are small beside the sums per day and account that a task
    makes of them, so this bounds the memory of a task.
    """
    return _setting(spark, "spark.sql.files.maxPartitionBytes", size)


def small_frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as a DataFrame that needs no Python workers."""
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


class Warehouse:
    """The stored tables of one installation, rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        return cls(spark, fresh_dir(spark, name))

    # ----------------------------------------------------------------- layout
    def _table_dir(self, table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{self.root}/{layer}/{name}"

    def schema(self, table: str) -> T.StructType:
        return TABLE_SCHEMAS[table]

    def partitions(self, table: str) -> tuple[str, ...]:
        return TABLE_PARTITIONS.get(table, ())

    def _fs_path(self, path: str):
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(sc._jsc.hadoopConfiguration()), p

    def versions(self, table: str) -> list[str]:
        """Names of the table's published versions, oldest first."""
        fs, p = self._fs_path(f"{self._table_dir(table)}/_published")
        return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []

    def superseded(self, table: str) -> list[str]:
        """Folders of published versions that a newer one has replaced."""
        return [f"{self._table_dir(table)}/{v}" for v in self.versions(table)[:-1]]

    def current_version(self, table: str) -> str | None:
        return (self.versions(table) or [None])[-1]

    def _next_version(self, table: str) -> str:
        number = int((self.current_version(table) or "v0-").split("-")[0][1:]) + 1
        return f"v{number:08d}-{uuid.uuid4().hex[:8]}"

    def _publish(self, table: str, version: str) -> None:
        fs, marker = self._fs_path(f"{self._table_dir(table)}/_published/{version}")
        fs.create(marker, False).close()

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def path(self, table: str) -> str:
        """Folder of the version that readers see."""
        version = self.current_version(table)
        if version is None:
            raise LookupError(f"table {table} does not exist")
        return f"{self._table_dir(table)}/{version}"

    def ensure(self, table: str) -> None:
        """Create the table, empty, if it does not exist yet."""
        if not self.exists(table):
            version = self._next_version(table)
            fs, p = self._fs_path(f"{self._table_dir(table)}/{version}")
            fs.mkdirs(p)
            self._publish(table, version)

    def ensure_all(self, tables: Iterable[str] | None = None) -> None:
        for table in tables or TABLE_SCHEMAS:
            self.ensure(table)

    # ------------------------------------------------------------------ reads
    def read(self, table: str) -> DataFrame:
        """The whole table, columns in schema order; a detail table has its feed's columns."""
        schema = self.schema(table)
        shown = schemas.FEEDS[table].schema if table in schemas.FEEDS else schema
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*shown.fieldNames())

    def read_stored(self, table: str) -> DataFrame:
        """The whole table with every stored column, such as the delivery of a posting."""
        schema = self.schema(table)
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def read_days(self, table: str, start: dt.date, end: dt.date, column: str = "on_date") -> DataFrame:
        """Rows of an inclusive date range; the filter prunes partitions."""
        return self.read(table).where(F.col(column).between(F.lit(start), F.lit(end)))

    # ----------------------------------------------------------------- writes
    def _write(self, df: DataFrame, table: str, path: str, mode: str, partition_mode: str = "static",
               in_place: bool = False) -> tuple[int, set[str]]:
        """Write ``df`` to ``path``; returns the rows and the partition folders written.

        Partitioned tables are rebalanced on their partition columns first, so
        that adaptive execution cuts each partition into files of the advisory
        size.  Large tables with few partitions are written ``in_place``: every
        task writes a file for each day it holds, which are more and smaller
        files, but the rows are not shuffled once more.  Rows are counted in the
        writing tasks, so a lost shuffle stage that runs again is not counted
        twice.
        """
        parts = self.partitions(table)
        out = df.select(*self.schema(table).fieldNames())
        if parts and not in_place:
            out = out.hint("rebalance", *parts)
        # Names are made from the distinct keys, not for every row.
        folders = F.transform(F.collect_set(F.struct(*parts)), lambda key: F.concat_ws(
            "/", *[F.concat(F.lit(f"{p}="), key[p].cast("string")) for p in parts])) if parts else F.array()
        obs = Observation()
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"), F.array_join(folders, "\n").alias("folders"))
        writer = out.write.partitionBy(*parts) if parts else out.write
        with open_partition_files(df.sparkSession):
            # Tables are written once and read often; zstd files are smaller than Spark's default.
            writer.mode(mode).option("partitionOverwriteMode", partition_mode).option("compression", "zstd").parquet(path)
        seen = obs.get
        return int(seen["rows"]), set(filter(None, (seen["folders"] or "").split("\n")))

    def overwrite(self, table: str, df: DataFrame, before_publish: Callable[[str], None] | None = None,
                  in_place: bool = False) -> int:
        """Replace the whole table with ``df``, which may read the table itself; returns the rows written.

        Readers see the old version until the new one is complete.
        ``before_publish`` is called with the new version's name when its
        files are written and before readers see them.
        """
        version = self._next_version(table)
        path = f"{self._table_dir(table)}/{version}"
        try:
            rows, _ = self._write(df, table, path, "errorifexists", in_place=in_place)
            if before_publish:
                before_publish(version)
        except Exception:
            fs, p = self._fs_path(path)
            fs.delete(p, True)
            raise
        self._publish(table, version)
        return rows

    def append(self, table: str, df: DataFrame, in_place: bool = False) -> int:
        self.ensure(table)
        return self._write(df, table, self.path(table), "append", in_place=in_place)[0]

    def write_partitions(self, table: str, df: DataFrame, in_place: bool = False) -> int:
        """Replace the partitions that ``df`` has rows for; returns the rows written."""
        self.ensure(table)
        return self._write(df, table, self.path(table), "overwrite", "dynamic", in_place)[0]

    def replace_partitions(self, table: str, df: DataFrame, keys: Iterable[dict[str, object]],
                           in_place: bool = False) -> int:
        """Replace the listed partitions with ``df``'s rows, and only those.

        Every partition of ``keys`` ends up holding exactly the rows of ``df``
        for it; one with no rows in ``df`` is emptied.  Other partitions are not
        touched.  ``df`` may read the partitions it replaces, but must not hold
        rows outside ``keys``.  Returns the number of rows written.
        """
        self.ensure(table)
        parts, path = self.partitions(table), self.path(table)
        rows, written = self._write(df, table, path, "overwrite", "dynamic", in_place)
        data = T.StructType([f for f in self.schema(table).fields if f.name not in parts])
        for folder in sorted({self._partition_dir(parts, k) for k in keys} - written):
            fs, p = self._fs_path(f"{path}/{folder}")
            if fs.exists(p):
                self.spark.createDataFrame([], data).coalesce(1).write.mode("overwrite").parquet(f"{path}/{folder}")
        return rows

    def replace_days(self, table: str, df: DataFrame, start: dt.date, end: dt.date, in_place: bool = False) -> int:
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
        return self.replace_partitions(table, df, [{"on_date": d} for d in days], in_place=in_place)

    @staticmethod
    def _partition_dir(parts: tuple[str, ...], key: dict[str, object]) -> str:
        return "/".join(f"{p}={key[p]}" for p in parts)

    def append_by_name(self, table: str, df: DataFrame) -> int:
        """Append rows matched to the table's columns by name.

        Columns the rows lack become NULL; extra columns are ignored; values
        are cast to the table's types.  No deduplication.
        """
        self.ensure(table)
        present = {c.lower(): c for c in df.columns}
        cols = [
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema(table).fields
        ]
        return self.append(table, df.select(*cols))
