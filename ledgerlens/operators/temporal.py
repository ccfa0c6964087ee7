"""Operators over versioned dimensions (rows valid over an inclusive date interval)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import col_or_name, date_lit, open_end

START, END = "data_actual_date", "data_actual_end_date"


def covers(day: Column | str | dt.date, start: str = START, end: str = END, open_ended: bool = False) -> Column:
    """True where the interval ``[start, end]`` contains ``day``; NULL end means open if ``open_ended``."""
    d = date_lit(day) if isinstance(day, dt.date) else col_or_name(day)
    e = open_end(end) if open_ended else F.col(end)
    return (F.col(start) <= d) & (d <= e)


def versions_as_of(dim: DataFrame, day: dt.date, start: str = START, end: str = END,
                   open_ended: bool = False) -> DataFrame:
    """Versions valid on ``day``."""
    return dim.where(covers(day, start, end, open_ended))


def versions_overlapping(dim: DataFrame, lo: dt.date, hi: dt.date, start: str = START, end: str = END,
                         open_ended: bool = False) -> DataFrame:
    """Versions valid on at least one day of ``[lo, hi]``."""
    e = open_end(end) if open_ended else F.col(end)
    return dim.where((F.col(start) <= date_lit(hi)) & (e >= date_lit(lo)))


def join_version_on_day(facts: DataFrame, dim: DataFrame, key: str, day_col: str,
                        columns: list[str], how: str = "left") -> DataFrame:
    """Attach ``columns`` of the ``dim`` version of ``key`` valid on ``day_col``.

    An equi-join on the key with the interval as a residual condition, so
    Spark shuffles (or broadcasts, when the dimension is small) on the key.
    Versions must not overlap, or facts are duplicated.
    """
    d = dim.select(F.col(key).alias("_k"), F.col(START).alias("_s"), F.col(END).alias("_e"), *columns)
    cond = (F.col(key) == F.col("_k")) & F.col(day_col).between(F.col("_s"), F.col("_e"))
    return facts.join(d, cond, how).drop("_k", "_s", "_e")


def join_rate_on_start(facts: DataFrame, rates: DataFrame, currency_col: str, day_col: str,
                       rate_col: str = "rate") -> DataFrame:
    """Attach the rate whose validity *starts* on the fact's day, NULL if none.

    Rates carry an interval, but the marts apply a rate only on its start
    date; on other days the amount passes unconverted.  This is a plain
    equi-join on (currency, day).
    """
    r = rates.select(F.col("currency_rk").alias("_cur"), F.col(START).alias("_day"),
                     F.col("reduced_cource").alias(rate_col))
    cond = (F.col(currency_col) == F.col("_cur")) & (F.col(day_col) == F.col("_day"))
    return facts.join(r, cond, "left").drop("_cur", "_day")


def overlapping_versions(dim: DataFrame, key: str = "account_rk") -> DataFrame:
    """Versions that start on or before the end of an earlier version of the same key."""
    w = Window.partitionBy(key).orderBy(START).rowsBetween(Window.unboundedPreceding, -1)
    return dim.withColumn("_prev_end", F.max(END).over(w)).where(F.col(START) <= F.col("_prev_end"))


class OverlappingVersionsError(ValueError):
    pass


def require_no_overlaps(dim: DataFrame, key: str = "account_rk") -> None:
    """Fail when two versions of one key are valid on the same day."""
    found = overlapping_versions(dim, key).select(key, START).limit(5).collect()
    if found:
        sample = ", ".join(f"{r[key]} from {r[START]}" for r in found)
        raise OverlappingVersionsError(f"overlapping versions in the account dimension: {sample}")


def overlap_pairs(dim: DataFrame, key: str = "account_rk") -> DataFrame:
    """Every pair of distinct versions of a key whose intervals share a day.

    Output-sensitive: versions are numbered by start within their key, and a
    running count over the merged start and end events tells, for each
    version, how many versions start by its end.  Only the overlapping later
    versions are then generated and fetched with an equi-join, so no key
    forms all pairs of its versions.
    """
    numbered = dim.select(key, START, END).withColumn(
        "_i", F.row_number().over(Window.partitionBy(key).orderBy(START, END))
    )
    events = numbered.select(key, F.col(START).alias("_d"), F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("_i")) \
        .unionByName(numbered.select(key, F.col(END).alias("_d"), F.lit(1).alias("_kind"), "_i"))
    running = Window.partitionBy(key).orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    reach = (events.withColumn("_started", F.sum(1 - F.col("_kind")).over(running))
             .where(F.col("_kind") == 1).select(key, "_i", F.col("_started").alias("_last")))
    later = (reach.where(F.col("_last") > F.col("_i"))
             .select(key, "_i", F.explode(F.sequence(F.col("_i") + 1, F.col("_last"))).alias("_j")))
    first = numbered.select(key, "_i", F.col(START).alias("first_start"), F.col(END).alias("first_end"))
    second = numbered.select(key, F.col("_i").alias("_j"), F.col(START).alias("second_start"),
                             F.col(END).alias("second_end"))
    return (later.join(first, [key, "_i"]).join(second, [key, "_j"])
            .where(F.col("first_start") < F.col("second_start"))
            .select(key, "first_start", "first_end", "second_start", "second_end"))


def version_gaps(dim: DataFrame, key: str = "account_rk") -> DataFrame:
    """Gaps of more than zero days between consecutive versions of a key."""
    w = Window.partitionBy(key).orderBy(START, END)
    prev_end = F.lag(END).over(w)
    return (dim.select(key, START, END).withColumn("_prev_end", prev_end)
            .where(F.col(START) > F.date_add("_prev_end", 1))
            .select(key, F.date_add("_prev_end", 1).alias("gap_start"), F.date_sub(START, 1).alias("gap_end"))
            .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1))


def clip_and_label_runs(dim: DataFrame, lo: dt.date, hi: dt.date, key: str = "account_rk") -> DataFrame:
    """Clip versions to ``[lo, hi]`` and label unbroken runs of validity.

    Adds ``valid_from`` / ``valid_to`` (the clipped interval) and
    ``run_start``: the first day of the run of back-to-back versions the
    version belongs to.  A version that starts the day after the previous
    one ends continues that run; any gap starts a new one.  Works on the
    dimension, before days are generated, so the window is over versions.
    """
    clipped = (versions_overlapping(dim, lo, hi)
               .withColumn("valid_from", F.greatest(F.col(START), date_lit(lo)))
               .withColumn("valid_to", F.least(F.col(END), date_lit(hi))))
    w = Window.partitionBy(key).orderBy("valid_from")
    starts_run = F.coalesce(F.lag("valid_to").over(w) < F.date_sub("valid_from", 1), F.lit(True))
    labelled = clipped.withColumn("_new", starts_run)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    return labelled.withColumn(
        "run_start", F.max(F.when(F.col("_new"), F.col("valid_from"))).over(upto)
    ).drop("_new")
