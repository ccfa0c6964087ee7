"""Checks that decide whether a feed may be loaded.

A load is all or nothing: one NULL in a NOT NULL column, one text over its
length limit or one value that does not parse rejects the whole feed before
anything is written.  All rules of a feed are counted in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import FeedSpec


class FeedRejected(ValueError):
    """A feed broke a load rule; nothing was written."""


def rule_conditions(spec: FeedSpec) -> dict[str, Column]:
    """Per rule, the condition that marks a line as breaking it."""
    rules = {spec.null_rule: F.greatest(*[F.col(c).isNull() for c in spec.required])
             if len(spec.required) > 1 else F.col(spec.required[0]).isNull()}
    for rule, cols in spec.length_rules.items():
        over = [F.coalesce(F.length(c) > spec.max_length[c], F.lit(False)) for c in cols]
        rules[rule] = F.greatest(*over) if len(over) > 1 else over[0]
    return rules


def count_violations(df: DataFrame, spec: FeedSpec, extra: dict[str, Column] | None = None) -> dict[str, int]:
    """Lines breaking each rule, and all lines under ``"lines"``, in one pass."""
    rules = {**rule_conditions(spec), **(extra or {})}
    aggs = [F.count(F.lit(1)).alias("lines")] + [
        F.coalesce(F.sum(cond.cast("long")), F.lit(0)).alias(name) for name, cond in rules.items()
    ]
    row = df.agg(*aggs).first()
    return {k: int(v) for k, v in row.asDict().items()}


def require_valid(df: DataFrame, spec: FeedSpec, extra: dict[str, Column] | None = None) -> int:
    """Raise ``FeedRejected`` if any rule is broken; return the number of lines."""
    counts = count_violations(df, spec, extra)
    broken = {k: v for k, v in counts.items() if k != "lines" and v}
    if broken:
        detail = ", ".join(f"{k}: {v} lines" for k, v in sorted(broken.items()))
        raise FeedRejected(f"{spec.feed} rejected ({detail})")
    return counts["lines"]
