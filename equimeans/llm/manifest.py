"""A Merkle manifest of a dataset: one digest for all records, and a proof for each.

The records of each source are the leaves of a tree in which every three
neighbours have their common digest above them, and the sources' roots are the
leaves of one more tree. Digests are SHA-256 in lower-case hexadecimal and are
hashed as text.

The trees are worked through by time-forward processing: nodes are labelled so
that children come before parents, and a digest is a message to the parent's
label in a priority queue ordered by label. A second sweep goes through the
labels backwards and sends each child its parent's part of the proof. The queue
is external: a task holds only the messages within a small subtree, and Spark's
sorted shuffle keeps those between subtrees.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equimeans.llm.staging import stage
from equimeans.shipping import ship_package

#: Children of a node.
WIDTH = 3

#: Levels of a subtree that is worked through at once; it has up to 729 leaves.
LEVELS = 6

_ROWS_AT_ONCE = 1500



def record_digest(*fields: str | Column) -> Column:
    """Digest of a record: each field as its UTF-8 length, a colon and its text, or ``-`` for null."""

    def framed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def with_proofs(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add each leaf's proof and the digests above it.

    ``leaves`` has ``source``, ``doc_id`` and ``leaf`` (a digest), and any other
    columns, which are passed on; the columns added here replace those of the
    same names. A source's leaves are ordered by ``doc_id`` (null first), equal
    ones by digest; sources are ordered bytewise, null first, and null is a
    source of its own. Repeated rows are leaves of their own.

    Adds ``subroot`` (of the source), ``root`` and the proof: ``before`` and
    ``after`` hold, level by level from the leaf up, the joined digests of the
    siblings on either side. An empty table has no rows and no root. ``levels``
    is the height of the subtrees that tasks work through at once, and changes
    no result.
    """
    ship_package(leaves.sparkSession)
    added = ("subroot", "root", "before", "after")
    kept = [c for c in leaves.columns if c not in added]
    # Null sorts before every source, the empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    row = F.struct("doc_id", *(F.col(f"`{c}`") for c in kept if c not in ("doc_id", "leaf")))
    floors = _floors(leaves.select(tree.alias("tree"), F.col("leaf").alias("digest"), row.alias("row")), "row.doc_id", levels)
    sources = floors[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree").alias("row"))
    upper = _floors(sources, "row.tree", levels)
    root = upper[-1].agg(F.max("digest")).first()[0]
    none = F.array().cast("array<string>")
    proofs = upper[-1].select("tree", "place", F.col("digest").alias("top"), none.alias("before"), none.alias("after"))
    proofs = _descend(upper, proofs, levels).select(
        "row.tree", F.lit(0).cast("long").alias("place"), F.col("digest").alias("top"), "before", "after"
    )
    done = _descend(floors, stage(proofs, "source-proofs"), levels)
    columns = [F.col("digest").alias(c) if c == "leaf" else F.col(f"row.`{c}`") for c in kept]
    return done.select(*columns, F.col("top").alias("subroot"), F.lit(root).cast("string").alias("root"), "before", "after")


def siblings(before: Column, after: Column) -> Column:
    """All digests of a proof in one text: level by level from the leaf up, left to right."""
    return F.array_join(F.zip_with(before, after, lambda b, a: F.concat(b, a)), "")


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and a proof lead to; it differs from the manifest's if the record was changed."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(steps, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _floors(leaves: DataFrame, order: str, levels: int) -> list[DataFrame]:
    """The trees' leaves, then the roots of their subtrees, and so on up to each tree's root."""
    floors = [_placed(leaves, order)]
    while len(floors) == 1 or not floors[-1].where("size > 1").isEmpty():
        floors.append(stage(_ascend(floors[-1], levels), "nodes"))
    return floors


def _placed(leaves: DataFrame, order: str) -> DataFrame:
    """Number each tree's leaves (``place``) and count them (``size``).

    Rows are sorted over all tasks, so a tree with most of the leaves is no
    burden to any of them; a leaf's place is its line in its task and the
    number of its tree's leaves in the tasks before.
    """
    keys = ("tree", order, "digest")
    task = F.spark_partition_id()
    line = F.monotonically_increasing_id() - F.shiftleft(task.cast("long"), 33)
    lines = stage(leaves, "leaves").repartitionByRange(*keys).sortWithinPartitions(*keys)
    lines = stage(lines.select("*", task.alias("task"), line.alias("line")), "sorted-leaves")
    own = Window.partitionBy("tree")
    earlier = own.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    slices = lines.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    slices = slices.select(
        "tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(own).alias("size")
    )
    placed = lines.join(slices, ["tree", "task"])
    return stage(placed.select("tree", (F.col("line") + F.col("shift")).alias("place"), "size", "digest", "row"), "placed-leaves")


def _height(size: int, most: int) -> int:
    """Levels above the leaves of a subtree of at most ``most``, in a tree that has ``size`` leaves."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // WIDTH), levels + 1
    return levels


def _climb(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """A subtree's root and the digests of each inner node's children, by the node's label.

    A label is a node's level and its place there. Each digest waits in the
    queue until its parent is the first label of all.
    """
    if not levels:
        return digests[0], {}
    queue = [(1, k // WIDTH, k % WIDTH, digest) for k, digest in enumerate(digests)]
    children = {}
    while True:
        level, place = label = queue[0][:2]
        children[label] = []
        while queue and queue[0][:2] == label:
            children[label].append(heapq.heappop(queue)[3])
        digest = sha256("".join(children[label]).encode()).hexdigest()
        if level == levels:
            return digest, children
        heapq.heappush(queue, (level + 1, place // WIDTH, place % WIDTH, digest))


def _proofs(
    children: dict[tuple[int, int], list[str]], levels: int, before: list[str], after: list[str]
) -> list[tuple[list[str], list[str]]]:
    """The proof of each leaf of a subtree, given that of its root."""
    proofs = {(levels, 0): (before, after)}
    for (level, place), digests in reversed(children.items()):
        above_before, above_after = proofs.pop((level, place))
        for k in range(len(digests)):
            proofs[level - 1, place * WIDTH + k] = (
                ["".join(digests[:k]), *above_before],
                ["".join(digests[k + 1 :]), *above_after],
            )
    return [proof for _label, proof in sorted(proofs.items())]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], list[tuple]]]:
    """Group rows that arrive ordered by their first two columns, ``tree`` and ``part``."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    for key, own in groupby(rows, lambda row: row[:2]):
        yield key, [row[2:] for row in own]


def _handed_on(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, _ROWS_AT_ONCE):
        columns = [pa.array(values, kind) for values, kind in zip(zip(*some, strict=True), schema.types, strict=True)]
        yield pa.record_batch(columns, schema=schema)


def _part(levels: int) -> Column:
    """The subtree that a node belongs to."""
    return F.floor(F.col("place") / WIDTH**levels).alias("part")


def _by_subtree(nodes: DataFrame) -> DataFrame:
    """Bring together what belongs to one subtree, in the order of places."""
    return nodes.repartition("tree", "part").sortWithinPartitions("tree", "part", "place")


def _ascend(floor: DataFrame, levels: int) -> DataFrame:
    """The root of each subtree, as a node of the next floor."""
    schema = pa.schema({"tree": pa.string(), "place": pa.int64(), "size": pa.int64(), "digest": pa.string()})

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (tree, part), nodes in _subtrees(batches):
            size = nodes[0][1]
            yield tree, part, -(-size // WIDTH**levels), _climb([node[2] for node in nodes], _height(size, levels))[0]

    nodes = floor.select("tree", _part(levels), "place", "size", "digest")
    return _by_subtree(nodes).mapInArrow(
        lambda batches: _handed_on(roots(batches), schema), "tree string, place long, size long, digest string"
    )


def _descend(floors: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """Send proofs from the trees' roots down to the leaves: ``row, digest, top, before, after``."""
    for floor in reversed(floors[1:-1]):
        proofs = stage(_delivered(floor.withColumn("row", F.lit(None).cast("string")), proofs, levels), "proofs")
    return _delivered(floors[0], proofs, levels)


def _delivered(floor: DataFrame, proofs: DataFrame, levels: int) -> DataFrame:
    """Extend the proofs of subtrees' roots to the nodes of ``floor``.

    A root's proof is a message that comes before the subtree's nodes.
    """
    kind = floor.schema["row"].dataType
    result = StructType.fromDDL("tree string, place long, digest string, top string, before array<string>, after array<string>")
    result = result.add("row", kind)
    schema = to_arrow_schema(result)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (tree, _part), ((*_none, top, before, after), *nodes) in _subtrees(batches):
            height = _height(nodes[0][1], levels)
            _root, children = _climb([node[2] for node in nodes], height)
            for (place, _size, digest, row, *_none), proof in zip(nodes, _proofs(children, height, before, after), strict=True):
                yield tree, place, digest, top, *proof, row

    nodes = floor.select("tree", _part(levels), "place", "size", "digest", "row")
    heads = proofs.select("tree", F.col("place").alias("part"), F.lit(-1).cast("long").alias("place"), "top", "before", "after")
    messages = nodes.unionByName(heads, allowMissingColumns=True)
    return _by_subtree(messages).mapInArrow(lambda batches: _handed_on(extended(batches), schema), result)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and proof of each of the stored ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return with_proofs(docs.select("doc_id", "source", record_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf")))
