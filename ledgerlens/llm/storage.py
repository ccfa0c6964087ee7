"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import fresh_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    This cuts the lineage: a lost executor repeats only the tasks of the job
    at hand, and a result used by several later steps is computed once.  The
    tables are small (ids, counts, fingerprints), never copies of the texts.
    They stay in the folder that ``spark.checkpoint.dir`` names, because the
    caller's lazy result still reads them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
