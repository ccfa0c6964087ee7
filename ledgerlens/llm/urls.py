"""URL filter: host and path rules, and path templates judged by their labelled pages.

Rules decide what they fit.  For all other pages every host gets a tree of path
templates.  Segments that vary become wildcards: numbers at once, and names
where a place in the tree holds many different ones.  Sibling branches whose
labelled pages are blocked about equally often are merged, so that small
branches borrow strength from their likes.  A branch is rejected when the share
of blocked pages among its labelled ones, smoothed towards one half, is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialize, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (rule, verdict): a rule is a host and the start of a path, and also fits all subdomains of the host.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

LEVELS = 8
# A place in the tree becomes a wildcard if it holds this many words and few pages for each.
MANY_WORDS, PAGES_PER_WORD = 20, 3
# Labelled pages that a branch needs to be merged with its neighbour, and the greatest distance in standard errors.
ENOUGH_LABELS, CLOSE = 10, 1.0
# Smoothing: as many imagined pages of each kind; and the smoothed share that rejects a branch.
IMAGINED, REJECTED = 1.0, 0.9


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty where it is null or has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    parts = [F.coalesce(F.regexp_extract(rest, r"(?s)^([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def longest_rule(rules: Sequence[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """``rule, verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, start = rule.partition("/")
        on_host = (F.col(host) == rule_host) | F.col(host).endswith(f".{rule_host}")
        found = F.when(on_host & F.col(path).startswith(slash + start),
                       F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_shape(path: str) -> Column:
    """Segments of a path with numbers as ``#``; segments beyond ``LEVELS`` are taken together as ``**``."""
    segments = F.split(F.regexp_replace(path, "[0-9]+", "#"), "/")
    return F.when(F.size(segments) > LEVELS, F.concat(F.slice(segments, 1, LEVELS), F.array(F.lit("**")))).otherwise(segments)


def path_templates(shapes: DataFrame) -> DataFrame:
    """``host, shape, template, labelled, blocked`` for every ``host, shape, pages, labelled, blocked``.

    Works down the tree, one level at a time, on the different shapes of each
    host.  A template is the shape with its varying words replaced by ``*``.
    """
    nodes = materialize(shapes.withColumn("template", F.lit("")), "url-shapes")
    depth = nodes.agg(F.max(F.size("shape"))).first()[0] or 0
    for level in range(depth):
        word = F.get("shape", F.lit(level))
        place = ["host", "template"]
        words = nodes.where(word.isNotNull() & ~word.startswith("#")).groupBy(*place, word.alias("_word")).agg(
            F.sum("pages").alias("pages"))
        varying = words.groupBy(*place).agg(F.count(F.lit(1)).alias("_words"), F.sum("pages").alias("_pages")).where(
            (F.col("_words") >= MANY_WORDS) & (F.col("_pages") < PAGES_PER_WORD * F.col("_words")))
        step = F.when(word.isNull(), "").when(F.col("_words").isNotNull() & ~word.startswith("#"), "/*").otherwise(
            F.concat(F.lit("/"), word))
        nodes = materialize(nodes.join(varying, place, "left").withColumn("template", F.concat("template", step))
                            .drop("_words", "_pages"), "url-templates")
    return nodes


def branch_purity(templates: DataFrame) -> DataFrame:
    """``host, template, purity``: the smoothed share of blocked pages of each labelled branch.

    Siblings (templates with the same parent) stand in order of their shares;
    one joins the branch before it if both have enough labels and their shares
    differ by no more than chance would explain.
    """
    branches = templates.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("labelled", "blocked")]).where(
        "labelled > 0").withColumns({"parent": F.regexp_replace("template", "/[^/]*$", ""),
                                     "share": F.col("blocked") / F.col("labelled")})
    siblings = Window.partitionBy("host", "parent").orderBy("share", "template")
    before, count = F.lag("share").over(siblings), F.lag("labelled").over(siblings)
    # Shares of 0 and 1 get the error of one page more of the other kind.
    rate = (F.col("blocked") + before * count + IMAGINED) / (F.col("labelled") + count + 2 * IMAGINED)
    error = F.sqrt(rate * (1 - rate) * (1 / F.col("labelled") + 1 / count))
    alike = (F.least("labelled", count) >= ENOUGH_LABELS) & (F.col("share") - before <= CLOSE * error)
    merged = branches.withColumn("_new", (~F.coalesce(alike, F.lit(False))).cast("int")).withColumn(
        "_branch", F.sum("_new").over(siblings.rowsBetween(Window.unboundedPreceding, 0)))
    branch = Window.partitionBy("host", "parent", "_branch")
    purity = (F.sum("blocked").over(branch) + IMAGINED) / (F.sum("labelled").over(branch) + 2 * IMAGINED)
    return merged.select("host", "template", purity.alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, label: Column | None = None) -> DataFrame:
    """``id, host, path, rule, verdict, template`` for every row of ``id, url``.

    ``label`` tells of known pages whether they are to be blocked (null:
    unknown); by default these are the pages that a rule decides.  ``template``
    is the rejected branch that a page lies in, else null.

    Null urls and urls without ``://`` have an empty host and path and are
    judged like any other.  Repeated rows and ids each keep their row, and ties
    between rules cannot occur, as two fitting rules of equal length are one.
    """
    host, path = host_and_path("url")
    decided = longest_rule(rules)
    parsed = pages.withColumns({"host": host, "path": path}).withColumns({
        "_rule": decided, "_shape": path_shape("path")})
    blocked = F.col("_rule.verdict") == "block" if label is None else label
    shapes = parsed.groupBy("host", F.col("_shape").alias("shape")).agg(
        F.count(F.lit(1)).alias("pages"), F.count(blocked).alias("labelled"), F.count_if(blocked).alias("blocked"))
    templates = materialize(path_templates(shapes), "url-tree")
    rejected = branch_purity(templates).where(F.col("purity") >= REJECTED)
    bad_shapes = templates.join(rejected, ["host", "template"]).select("host", F.col("shape").alias("_shape"), "template")
    verdict = F.coalesce("_rule.verdict", F.when(F.col("template").isNotNull(), "block").otherwise("allow"))
    return parsed.join(bad_shapes, ["host", "_shape"], "left").select(
        "id", "host", "path", F.col("_rule.rule").alias("rule"), verdict.alias("verdict"), "template")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    pages = read_table(spark, folder, "pages").select(F.col("page_id").alias("id"), "url")
    return judge_urls(pages).withColumnRenamed("id", "page_id")
