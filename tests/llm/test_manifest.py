import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from equimeans.llm.manifest import LEVELS, folded, record_digest, siblings, with_proofs


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, its siblings from the leaf up."""
    paths = [[] for _ in leaves]
    under = [[k] for k in range(len(leaves))]
    while len(leaves) > 1:
        above, held = [], []
        for at in range(0, len(leaves), 3):
            run = leaves[at : at + 3]
            for k in range(len(run)):
                for leaf in under[at + k]:
                    paths[leaf] += [*run[:k], *run[k + 1 :]]
            above.append(digest("".join(run)))
            held.append([leaf for k in range(len(run)) for leaf in under[at + k]])
        leaves, under = above, held
    return leaves[0], paths


def brute_force(rows):
    """``(doc_id, leaf) -> subroot, root, digest of the siblings`` for rows of source, doc_id and leaf."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r[1:] for r in rows if r[0] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees.append((own, *tree([leaf for _doc, leaf in own])))
    root, upper = tree([t[1] for t in trees])
    return sorted(
        (str(doc), leaf, subroot, root, digest("".join(path + above)))
        for (own, subroot, paths), above in zip(trees, upper)
        for (doc, leaf), path in zip(own, paths)
    )


@pytest.mark.parametrize("levels", [2, LEVELS])
def test_proofs_match_brute_force(spark, levels):
    rng = random.Random(levels)
    sizes = {None: 2, "": 1, "a": 3, "b": 4, "é": 28, "z": 81, "Z": 82, "hot": 400, "\U0001f600": 9}
    rows = [(s, k if k else None, digest(str(rng.random()))) for s, n in sizes.items() for k in range(n)]
    rows += rows[-3:]  # repeated rows
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string").withColumn("place", F.lit("x"))
    proof = F.col("before"), F.col("after")
    found = with_proofs(table, levels).withColumn("folded", folded(F.col("leaf"), *proof)).withColumn("siblings", F.sha2(siblings(*proof), 256))
    got = found.collect()
    assert found.columns[:4] == table.columns
    assert {(r.place, r.folded == r.root) for r in got} == {("x", True)}
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings) for r in got) == brute_force(rows)


def test_a_changed_record_leads_to_another_root(spark, odd):
    fields = ("doc_id", "source", "lang", "n_chars")
    changed = F.concat("text", F.lit(" "))
    leaves = odd.select("doc_id", "source", "text", record_digest(*fields, "text").alias("leaf"), record_digest(*fields, changed).alias("other"))
    proof = F.col("before"), F.col("after")
    found = with_proofs(leaves).select("text", (folded(F.col("other"), *proof) == F.col("root")).alias("same")).collect()
    assert len(found) == odd.count()
    assert all(r.same == (r.text is None) for r in found)


def test_digests_frame_each_field(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string").select(record_digest("a", "b", "c", "d")).first()
    assert row[0] == digest("1:7-2:é0:")


def test_single_record_and_empty_table(spark, empty):
    leaf = digest("x")
    one = with_proofs(spark.createDataFrame([("s", 1, leaf)], "source string, doc_id long, leaf string")).first()
    assert (one.subroot, one.root, one.before, one.after) == (leaf, leaf, [], [])
    assert with_proofs(empty.select("source", "doc_id", F.lit("").alias("leaf"))).count() == 0
