"""Similarity join of documents on word n-grams, by vertical partitioning.

All n-grams have one global order, that of their hashes, and the order is cut
into fragments. The cut is used twice:

* To find which documents to compare, the order is cut so finely that two
  linked sets, which differ in few n-grams, must agree on whole fragments.
  Small sets leave too few n-grams in a fragment for that; they must agree on
  some of their first n-grams instead, in an order that puts those of many
  documents last, so that a common line brings no one together. Documents that
  agree belong to one neighbourhood.
* To compare them, each fragment's overlaps are counted separately and summed
  for each pair.

Documents with the same set stand for one node throughout. Pairs are counted
in blocks of a neighbourhood inside the tasks and never become rows: a block
hands on only enough links to connect what is linked. A large neighbourhood is
compared with a few representatives first, which connects nearly all copies of
one text. After that, all are compared only with the documents outside the
largest group, so the work does not grow with the square of the copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equimeans.llm.components import connected
from equimeans.llm.staging import stage
from equimeans.llm.words import mix, text_bytes, text_chunks, window_hashes, word_hashes, word_spans
from equimeans.shipping import ship_package

#: Fragments of the n-gram order in which overlaps are counted.
COUNTED_FRAGMENTS = 8

#: Documents in a block, and representatives of a neighbourhood that each of its blocks meets.
BLOCK, REPRESENTATIVES = 1024, 32

#: Ratio between the set sizes at which the fine cut changes.
SIZE_STEP = 1.6

#: Fragments in the fine cut at least.
FEWEST_FRAGMENTS = 32

#: N-grams of the largest set whose links are found by the beginning of the
#: order, and n-grams there on which two sets must agree.
SMALL_SET, AGREED = 60, 2

#: Counters of how common n-grams are; several n-grams share one.
COUNTERS = 1 << 18

_COLUMNS = 4096

#: Rows of the longest table of nodes (16 bytes each) that is sent to every task,
#: so that texts and n-grams need not be moved to be joined with it.
SENT_NODES = 1_000_000

#: Sets that a task remembers, so as not to describe copies again.
_REMEMBERED = 1_000_000


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document's words are what stands between ASCII white space, with A to Z in
    lower case; its set holds its distinct runs of ``width`` words, or all its
    words as one run if it has fewer. Returns for each row ``doc_id``,
    ``n_shingles`` (the size of the set) and ``component_id``, the smallest
    ``doc_id`` that links reach, its own included. Null, empty and blank texts
    have an empty set and are linked with nothing. Repeated rows stay repeated
    and are linked with each other. Rows without a ``doc_id`` have a null
    ``component_id``, unless a row with an id has an equal set.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_chunks(batches):
            sizes, keys, grams, at = shingle_sets(batch.column("text"), width)
            prints, small = [], []
            for i, key in enumerate(keys.tolist()):
                fresh = sizes[i] > 0 and key not in seen
                seen.add(key)
                own = grams[at[i] : at[i + 1]]
                prints.append(fragment_prints(own, percent / 100) if fresh and sizes[i] > SMALL_SET else None)
                small.append(own.view(np.int64) if fresh and _needs_beginning(sizes[i], percent) else None)
            if len(seen) > _REMEMBERED:
                seen.clear()
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes),
                    "node": pa.array(keys.view(np.int64), mask=sizes == 0),
                    "prints": pa.array(prints, pa.list_(pa.int64())),
                    "small": pa.array(small, pa.list_(pa.int64())),
                }
            )

    described = stage(
        docs.mapInArrow(describe, "doc_id long, n_shingles long, node long, prints array<long>, small array<long>"), "shingles"
    )
    nodes = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    links = connected(_linked(docs, described, nodes, width, percent))
    roots = (
        nodes.join(links, "node", "left")
        .select("node", "first", "rows", F.coalesce("component", "node").alias("component"))
    )
    smallest = roots.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("rows").alias("members"))
    labels = _sent(roots.join(smallest.where("members > 1"), "component").select("node", "component_id"))
    return (
        described.select("doc_id", "n_shingles", "node")
        .join(labels, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's set of n-gram hashes: its size, a key that equal sets share, all hashes in order, offsets."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends, lower=True)
    windows = window_hashes(hashes, width)
    counts = np.diff(first)
    sets = []
    for start, count in zip(first[:-1].tolist(), counts.tolist(), strict=True):
        if count >= width:
            grams = np.sort(windows[start : start + count - width + 1])
            sets.append(grams[np.concatenate([[True], grams[1:] != grams[:-1]])])
        else:
            sets.append(window_hashes(hashes[start : start + count], count) if count else hashes[:0])
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    at = np.concatenate([[0], np.cumsum(sizes)])
    grams = np.concatenate(sets) if sets else hashes[:0]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)))])
    return sizes, mix(sums[at[1:]] - sums[at[:-1]] + sizes.astype(np.uint64)), grams, at


def _needs_beginning(size: int, percent: int) -> bool:
    """Whether a set can be linked with a different one of at most ``SMALL_SET`` n-grams."""
    alone = 100 * size < percent * (size + 1) and 100 * (size - 1) < percent * size
    return not alone and _least_shared(size, percent) <= SMALL_SET


def _least_shared(size: int, percent: int) -> int:
    """N-grams that a set shares with any it is linked with, and so the size of the smallest of those."""
    return -(-size * percent // 100)


@lru_cache(maxsize=256)
def _choices(count: int, taken: int) -> np.ndarray:
    return np.array(list(combinations(range(count), taken)), dtype=np.int64)


def _common(described: DataFrame) -> np.ndarray:
    """In how many small sets the n-grams of each counter occur; there are always ``COUNTERS`` of them."""
    grams = described.select(F.explode("small").alias("gram"))
    counts = grams.groupBy(F.col("gram").bitwiseAND(COUNTERS - 1).alias("counter")).agg(F.count("*").alias("sets")).toArrow()
    common = np.zeros(COUNTERS, dtype=np.int64)
    common[counts["counter"].to_numpy()] = counts["sets"].to_numpy()
    return common


def _prints(described: DataFrame, percent: int) -> DataFrame:
    """``print, node``: nodes of linked documents have some print in common."""
    common = described.sparkSession.sparkContext.broadcast(_common(described))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [beginning_prints(np.array(grams, dtype=np.int64).view(np.uint64), percent, common.value) for grams in batch.column("small").to_pylist()]
            yield pa.record_batch({"node": batch.column("node"), "prints": pa.array(prints, pa.list_(pa.int64()))})

    small = described.where("small is not null").select("node", "small").mapInArrow(begin, "node long, prints array<long>")
    return described.select("node", "prints").union(small).select(F.explode("prints").alias("print"), "node")


def beginning_prints(grams: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """A hash of each choice of a few n-grams from the beginning of a set, the least ``common`` ones.

    If a set shares all but ``d`` of its n-grams, the first ``k`` shared ones are
    among its first ``d + k``. That holds for both sets of a link, so they have
    the choice of these ``k`` in common, without exception. ``k`` is ``AGREED``,
    or less where the smaller set may share fewer; a set has prints for each
    ``k`` that its links can have.
    """
    least = _least_shared(len(grams), percent)
    grams = grams[np.lexsort((grams, common[grams & np.uint64(COUNTERS - 1)]))]
    scrambled = mix(grams + np.uint64(11))
    out = []
    for k in sorted({min(AGREED, _least_shared(size, percent)) for size in range(least, len(grams) + 1)}):
        chosen = _choices(len(grams) - least + k, k)
        out.append(mix(scrambled[chosen].sum(axis=1, dtype=np.uint64) + np.uint64(k)))
    return np.concatenate(out).view(np.int64)


def fragment_prints(grams: np.ndarray, share: float) -> np.ndarray:
    """Hashes of neighbouring fragments of a set, such that similar sets have some in common.

    Sets of similarity ``share`` or more differ in at most ``(1 / share - 1)``
    of the smaller one's size. That many n-grams cannot touch every fragment
    once there are more fragments than that, and the fewer they are, the longer
    is the run of untouched neighbours that must remain. Each run of that
    length gives a print. How fine the cut is depends on the smaller size; a
    set takes part in the cut for its own size and in that for the smallest
    size it can be linked with. Runs with few n-grams are left out, as they agree
    by chance.
    """
    size = len(grams)
    step = np.log(SIZE_STEP)
    levels = {int(np.log(size) / step), int(np.log(max(1.0, np.ceil(size * share))) / step)}
    least = 2 + (size >= 200)
    top = grams >> np.uint64(32)
    scrambled = mix(grams + np.uint64(7))
    out = []
    for level in levels:
        differ = max(1, int(SIZE_STEP ** (level + 1) * (1 / share - 1)))
        cut = max(FEWEST_FRAGMENTS, differ + 1)
        run = -(-(cut - differ) // differ)
        ends = np.searchsorted(top, (np.arange(1, cut + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(cut))
        held = np.concatenate([[0], ends, size + ends[: run - 1]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled)])
        sums = np.concatenate([sums[held[: cut + 1]], sums[-1] + sums[ends[: run - 1]]])
        first = np.arange(cut)
        prints = sums[first + run] - sums[first] + first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        out.append(mix(prints + np.uint64(level))[held[first + run] - held[first] >= least])
    return np.concatenate(out).view(np.int64)


def _agreeing(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` between nodes that share a fragment: each with the first node of that fragment."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, hub = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            prints, nodes = (batch.column(k).to_numpy() for k in ("print", "node"))
            new = np.concatenate([[prints[0] != last], prints[1:] != prints[:-1]])
            if not new[0]:
                prints, nodes, new = np.append(last, prints), np.append(hub, nodes), np.append(True, new)
            starts = np.flatnonzero(new)
            hubs = np.repeat(nodes[starts], np.diff(np.append(starts, len(nodes))))
            last, hub = prints[-1], hubs[-1]
            pairs = np.unique(np.stack([hubs, nodes], axis=1)[hubs != nodes], axis=0)
            yield pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    return prints.repartition("print").sortWithinPartitions("print", "node").mapInArrow(runs, "a long, b long")


def _linked(docs: DataFrame, described: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all linked nodes, from exact overlaps."""
    near = stage(connected(_agreeing(_prints(described, percent))), "neighbours")
    sets = stage(_fragments(docs, near.join(nodes, "node").select("node", F.col("first").alias("doc_id")), width), "fragments")
    near = near.join(near.groupBy("component").agg(F.count("*").alias("members")), "component")
    chosen = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / REPRESENTATIVES)) == 0
    links = stage(_compared(sets, near.select("node", "component", chosen.alias("apart")), percent), "links")

    # Neighbourhoods of one block have been compared in full.
    large = near.where(F.col("members") > BLOCK)
    if large.isEmpty():
        return links
    groups = connected(links).select("node", F.col("component").alias("group"))
    large = large.join(groups, "node", "left").select("node", "component", F.coalesce("group", "node").alias("group"))
    largest = large.groupBy("component", "group").count().groupBy("component").agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    rest = large.join(largest, "component").select("node", "component", (F.col("group") != F.col("largest")).alias("apart"))
    return links.union(_compared(sets, rest, percent))


def _sent(table: DataFrame) -> DataFrame:
    """Store a table of nodes and send it to every task if it is short enough."""
    table = stage(table, "nodes")
    return F.broadcast(table) if table.count() <= SENT_NODES else table


def _fragments(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The n-grams of the ``wanted`` nodes in each fragment of the order: ``node, size, fragment, grams``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array([(k << 64) // COUNTED_FRAGMENTS for k in range(1, COUNTED_FRAGMENTS)], dtype=np.uint64)
        for batch in text_chunks(batches):
            sizes, keys, grams, at = shingle_sets(batch.column("text"), width)
            rows = []
            for i, node in enumerate(batch.column("node").to_pylist()):
                if int(keys[i : i + 1].view(np.int64)[0]) != node:
                    continue  # another row with the same id
                own = grams[at[i] : at[i + 1]]
                parts = np.split(own, np.searchsorted(own, edges))
                rows += [(node, int(sizes[i]), k, part.tobytes()) for k, part in enumerate(parts)]
            kinds = {"node": pa.int64(), "size": pa.int64(), "fragment": pa.int32(), "grams": pa.binary()}
            columns = list(zip(*rows, strict=True)) if rows else [[] for _ in kinds]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    texts = docs.join(_sent(wanted), "doc_id").select("text", "node")
    return texts.mapInArrow(cut, "node long, size long, fragment int, grams binary")


def _meetings(near: DataFrame) -> DataFrame:
    """Which nodes are compared with each other: those of the same ``unit``.

    ``near`` has ``node, component, apart``. In each neighbourhood those that
    stand apart meet all others, and the others those of their own block.
    """
    sizes = near.groupBy("component").agg(
        F.ceil(F.count_if(~F.col("apart")) / BLOCK).alias("blocks"),
        F.greatest(F.lit(1), F.ceil(F.count_if("apart") / BLOCK)).alias("apart_blocks"),
    )
    block, apart_block = (F.pmod(F.xxhash64("node"), F.col(n)) for n in ("blocks", "apart_blocks"))

    def each(count: str, unit) -> Column:
        numbers = F.filter(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda k: k < F.col(count))
        return F.transform(numbers, unit)

    def pair(kind: str, one: Column, other: Column) -> Column:
        return F.xxhash64("component", F.lit(kind), one, other)

    among = each("apart_blocks", lambda other: pair("apart", F.least(other, apart_block), F.greatest(other, apart_block)))
    across = each("blocks", lambda other: pair("across", other, apart_block))
    own = each("apart_blocks", lambda other: pair("across", block, other))
    units = F.when(F.col("apart"), F.concat(among, across)).otherwise(own)
    return near.join(sizes, "component").select("node", F.explode(units).alias("unit"))


def _compared(sets: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the nodes that meet."""
    units = sets.join(_sent(_meetings(near)), "node").select("unit", "fragment", "node", "size", "grams")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _units(batches, percent):
            yield pa.record_batch({"a": pa.array(found[:, 0]), "b": pa.array(found[:, 1])})

    return (
        units.repartition("unit").sortWithinPartitions("unit", "fragment", "node").mapInArrow(count, "a long, b long")
    )


def _units(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[np.ndarray]:
    """Go through blocks of documents fragment by fragment; yields each block's links."""
    unit = fragment = None
    nodes: list[int] = []
    sizes: list[int] = []
    parts: list[np.ndarray] = []
    overlaps: np.ndarray | None = None
    for batch in batches:
        columns = (batch.column(k) for k in ("unit", "fragment", "node", "size", "grams"))
        for u, f, node, size, grams in zip(*(c.to_pylist() for c in columns), strict=True):
            if (u, f) != (unit, fragment):
                if parts:
                    overlaps = _add(overlaps, _overlaps(parts))
                if u != unit:
                    if overlaps is not None:
                        yield _spanning(np.array(nodes), np.array(sizes), overlaps, percent)
                    overlaps = None
                unit, fragment, nodes, sizes, parts = u, f, [], [], []
            nodes.append(node)
            sizes.append(size)
            parts.append(np.frombuffer(grams, dtype=np.uint64))
    if parts:
        yield _spanning(np.array(nodes), np.array(sizes), _add(overlaps, _overlaps(parts)), percent)


def _add(total: np.ndarray | None, part: np.ndarray) -> np.ndarray:
    return part if total is None else total + part


def _overlaps(parts: list[np.ndarray]) -> np.ndarray:
    """How many n-grams of one fragment each two documents share."""
    count = len(parts)
    total = np.zeros((count, count), dtype=np.float32)
    grams = np.concatenate(parts)
    owner = np.repeat(np.arange(count), [len(p) for p in parts])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1 if len(grams) else new
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((count, int(column[b - 1]) - start + 1), dtype=np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held @ held.T
    return total.astype(np.int64)


def _spanning(nodes: np.ndarray, sizes: np.ndarray, overlaps: np.ndarray, percent: int) -> np.ndarray:
    """Links from the first node of each linked group to its other nodes."""
    linked = 100 * overlaps >= percent * (sizes[:, None] + sizes[None, :] - overlaps)
    free = np.ones(len(nodes), dtype=bool)
    found = []
    for start in range(len(nodes)):
        if not free[start]:
            continue
        free[start] = False
        reached = edge = np.array([start])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & free)
            free[edge] = False
            reached = np.append(reached, edge)
        found += [(nodes[start], nodes[k]) for k in reached[1:]]
    return np.array(found, dtype=np.int64).reshape(-1, 2)


def document_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored ``documents``: 4-word shingles, similarity 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
