"""Mix sources to target weights by hierarchical budgeting.

The token budget flows down a tree of domains, languages and sources. Each node
shares its budget among its children by weight. A child that has too little
text, even when repeated for the allowed number of epochs, gives the rest to its
siblings; only what the siblings cannot take either is shared out one level up.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equimeans.llm.staging import stage

#: Domain of each source of the stored documents, and the domains' weights.
#: Sources that are not listed belong to the domain ``other``.
DOMAINS = {
    "crawl": ["src0", "src1", "src2", "src3", "src4"],
    "reference": ["src5", "src6", "src7", "src8", "src9"],
    "forums": ["src10", "src11", "src12", "src13", "src14"],
    "news": ["src15", "src16", "src17", "src18", "src19"],
}
DOMAIN_WEIGHTS = {"crawl": 0.4, "reference": 0.3, "forums": 0.1, "news": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}

LEVELS = ("domain", "language", "site")

_BUCKETS = 4096


def domain_of(source: Column) -> Column:
    listed = F.create_map(*(F.lit(x) for domain, sources in DOMAINS.items() for s in sources for x in (s, domain)))
    return F.coalesce(listed[source], F.lit("other"))


def budgets(
    leaves: DataFrame, share: float, epochs: int, weights: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Add ``budget``, in tokens, to ``leaves`` (the columns of ``LEVELS`` and ``tokens``).

    The whole budget is ``share`` of all tokens. ``weights`` names the weights
    of values of a level; a value without one has the mean weight of its level's
    named values (1 if there are none), so a level without weights is shared
    equally.
    """
    table = leaves.withColumn("room", F.col("tokens") * float(epochs))
    top = table.agg(F.least(F.sum("tokens") * share, F.sum("room")).alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[: depth - 1])
        own = weights.get(LEVELS[depth - 1], {})
        usual = sum(own.values()) / len(own) if own else 1.0
        named = F.create_map(*(F.lit(x) for item in own.items() for x in item)) if own else None
        weight = F.coalesce(named[F.col(path[-1])], F.lit(usual)) if own else F.lit(1.0)
        children = table.groupBy(*path).agg(F.sum("room").alias("room")).withColumn("weight", weight.cast("double"))
        children = children.join(top, parent) if parent else children.join(F.broadcast(top))
        top = _poured(children, parent).select(*path, "budget")
    return leaves.join(top, list(LEVELS))


def _poured(children: DataFrame, parent: list[str]) -> DataFrame:
    """Share each parent's ``budget`` among its children by weight, none beyond its ``room``.

    In order of room per weight, a child is full if even an equal share among it
    and those after it, of what the ones before have left, exceeds its room.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), LEVELS[len(parent)])
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    sized = children.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("room"))
    rest = F.min(F.when(~F.col("full"), F.struct(F.col("room") / F.col("weight"), "level"))).over(Window.partitionBy(*parent))
    return sized.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(rest["level"] * F.col("weight")))


def mixed(
    docs: DataFrame,
    share: float = 0.7,
    epochs: int = 4,
    seed: int = 17,
    tokens: Column | None = None,
    domain: Column | None = None,
    weights: Mapping[str, Mapping[str, float]] | None = None,
) -> DataFrame:
    """How often each document is read so that the corpus has the target weights.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``. A document's
    length is ``tokens``, or else a quarter of its UTF-8 bytes, rounded up. Each
    leaf of the tree reads all its documents for as many whole epochs as its
    budget allows, and then the beginning of one more epoch, whose order depends
    on ``seed`` and the epoch's number; the document that crosses the budget is
    read if at least half of it fits. Returns ``doc_id``, the tree's columns, ``tokens`` and ``times``
    for every row, those read no times included. Null languages and sources
    count as ``unknown``; null and empty texts have no tokens and are read as
    often as the epochs that they stand in.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = tokens if tokens is not None else F.ceil(F.octet_length(text) / 4)
    named = {k: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for k, c in (("language", "lang"), ("site", "source"))}
    rows = docs.select(
        "doc_id",
        (domain if domain is not None else domain_of(named["site"])).alias("domain"),
        named["language"].alias("language"),
        named["site"].alias("site"),
        F.coalesce(size.cast("long"), F.lit(0)).alias("tokens"),
    )
    rows = stage(rows, "mix-rows")
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    shares = weights if weights is not None else {"domain": DOMAIN_WEIGHTS, "language": LANGUAGE_WEIGHTS}
    plan = budgets(leaves, share, epochs, shares).select(
        *LEVELS,
        F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).alias("whole"),
        F.when(F.col("tokens") > 0, F.col("budget") % F.col("tokens")).otherwise(0.0).alias("rest"),
    )
    order = F.xxhash64(F.lit(seed), "whole", "doc_id")
    dealt = rows.join(plan, list(LEVELS)).withColumn("order", order).withColumn(
        "bucket", F.shiftright("order", 52)
    )
    return _read(dealt.repartition(*LEVELS, "bucket")).select("doc_id", *LEVELS, "tokens", "times")


def _read(dealt: DataFrame) -> DataFrame:
    """Add ``times``: whole epochs, and one more within the beginning that the rest pays for.

    The order of an epoch is cut into buckets, whose sizes say where each bucket
    begins, so that a leaf with a large part of all rows needs no task of its own.
    """
    key = [*LEVELS, "bucket"]
    sizes = dealt.groupBy(*key).agg(F.sum("tokens").alias("held"))
    earlier = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*key, F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    so_far = Window.partitionBy(*key).orderBy("order", "doc_id", "tokens").rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumn("end", F.sum("tokens").over(so_far)).join(starts, key)
    more = (F.col("start") + F.col("end") - F.col("tokens") / 2 <= F.col("rest")).cast("int")
    return placed.withColumn("times", F.col("whole").cast("int") + F.when(F.col("rest") > 0, more).otherwise(0))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each stored document is read for the production mix."""
    return mixed(spark.read.parquet(f"{folder}/documents.parquet"))
