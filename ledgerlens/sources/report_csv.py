"""Comma-separated report files: export with a header, import by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a UTF-8 comma CSV with a header.

    NULL is written as an empty field; leading and trailing spaces of text
    are kept.  ``single_file`` writes one part file (for small reports).
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a comma CSV binding columns by header name, case-insensitively.

    Columns of ``schema`` missing from the file are NULL, extra file columns
    are ignored, empty fields are NULL, and values are cast to the schema's
    types.
    """
    raw = (spark.read.option("header", True).option("encoding", "UTF-8").option("escape", '"').option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    present = {c.lstrip("﻿").strip().lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        name = present.get(f.name.lower())
        value = F.nullif(F.col(f"`{name}`"), F.lit("")) if name else F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
