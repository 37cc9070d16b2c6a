"""Connected components of links held in a distributed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimeans.llm.staging import stage


def connected(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that its links reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; links with a
    null end and links of a node with itself say nothing and are left out, and
    repeated links count once. Returns ``node, component`` for each node that
    has a link; no links give an empty table.

    Every round ties each node's neighbours to the smallest of them, first the
    larger ones and then the smaller ones. The number of links never grows and
    a chain halves in each round, so few rounds are needed. Each round's links
    are a table in the shared folder.
    """
    current = stage(_tidy(links, F.col("a"), F.col("b")), "links")
    state = _state(current)
    while state[0]:
        current = stage(_tie(_tie(current, larger=True), larger=False), "links")
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return roots.union(current.select("a", "a").distinct())


def _tidy(links: DataFrame, a: Column, b: Column) -> DataFrame:
    """Links from the smaller to the larger node, each once."""
    return (
        links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), (a != b).alias("differ"))
        .where("differ and a is not null and b is not null")
        .select("a", "b")
        .distinct()
    )


def _state(links: DataFrame) -> tuple[int, int]:
    """Number of links and a checksum that does not depend on their order."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").bitwiseAND((1 << 31) - 1))).first()
    return row[0], row[1] or 0


def _tie(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to the smallest neighbour."""
    sides = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    if larger:
        sides = sides.union(links.select("a", "b"))
    least = sides.groupBy("node").agg(F.min("other").alias("other"))
    least = least.select("node", F.least("node", "other").alias("root"))
    joined = sides.join(least, "node")
    if larger:
        return _tidy(joined.where("other > node"), F.col("root"), F.col("other"))
    own = least.select(F.col("root").alias("a"), F.col("node").alias("b"))
    return _tidy(joined.select("root", "other").union(own), F.col("root"), F.col("other"))
