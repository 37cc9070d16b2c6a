"""Remove boilerplate lines that spread over many sites.

How far a line spreads is the number of distinct sites it stands on. Sketches
of that number merge by aggregation, so a line on every page costs no more than
a rare one. Only lines whose estimate lies near the threshold are counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.llm.staging import stage

#: Sites on which a line must stand to be boilerplate.
MIN_SITES = 10

#: Lines with fewer words repeat by chance, and so must stand on ``SHORT_FACTOR`` times as many sites.
MIN_WORDS, SHORT_FACTOR = 3, 2

_SPACE = " \t\r\v\f"
_SKETCH_BITS = 10
_MARGIN = 4 * 1.04 / 2 ** (_SKETCH_BITS / 2)


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove lines that stand on ``min_sites`` sites or more, but for one copy of each.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the site). The copy in
    the smallest ``doc_id`` stays, so no content is lost: an article copied to
    many sites stays whole in one document. Lines are compared without the white
    space around them; lines of fewer than ``min_words`` words must stand on twice
    as many sites, and lines without a word never go. Returns
    all rows and columns with the shortened ``text`` and with ``lines_removed``
    (which replaces a column of that name). A null text stays null; null sources
    count as one site. Rows with the same ``doc_id`` are treated alike; rows
    without an id keep their text.
    """
    lines = stage(_lines(docs, min_words), "lines")
    spread = _boilerplate(lines, min_sites)
    marked = lines.join(spread, "line").where("doc_id != first.doc_id or position != first.position")
    drop = marked.groupBy("doc_id").agg(F.collect_set("position").alias("_drop"))
    kept = F.filter(F.split("text", "\n"), lambda _line, k: ~F.array_contains("_drop", k))
    shorter = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    joined = docs.drop("lines_removed").join(drop, "doc_id", "left")
    columns = [c for c in docs.columns if c not in ("text", "lines_removed")]
    removed = F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop")).cast("long")
    return joined.select(*(F.col(f"`{c}`") for c in columns), shorter.alias("text"), removed.alias("lines_removed"))


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, site, position, line`` (a hash), ``short`` of each line with a word."""
    lines = docs.where("doc_id is not null").select(
        "doc_id",
        F.xxhash64(F.coalesce(F.col("source").cast("string"), F.lit(""))).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("position", "content"),
    )
    content = F.btrim("content", F.lit(_SPACE))
    short = F.size(F.split(content, "\\s+", min_words)) < min_words
    return lines.where(content != "").select("doc_id", "site", "position", F.xxhash64(content).alias("line"), short.alias("short"))


def _boilerplate(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on ``min_sites`` sites or more, each with its ``first`` place."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_SKETCH_BITS))).alias("sites"),
        F.min(F.struct("doc_id", "position")).alias("first"),
        (min_sites * F.when(F.first("short"), SHORT_FACTOR).otherwise(1)).alias("needed"),
    )
    spread = stage(spread.where(F.col("sites") >= F.col("needed") * (1 - _MARGIN)), "line-spread")
    near = F.col("sites") <= F.col("needed") * (1 + _MARGIN)
    exact = (
        lines.join(spread.where(near).select("line", "needed"), "line")
        .select("line", "needed", "site")
        .distinct()
        .groupBy("line", "needed")
        .count()
        .where(F.col("count") >= F.col("needed"))
    )
    return spread.where(~near).select("line", "first").union(spread.join(exact, "line", "left_semi").select("line", "first"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``documents`` without boilerplate lines."""
    return without_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))
