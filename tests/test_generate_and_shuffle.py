"""Mixture quotas and generation, and the seeded shuffle."""

import math
from collections import Counter

import numpy as np
import pytest

from equimeans.operators.shuffle import permute

SPEC_SCHEMA = (
    "spec_id bigint, n bigint, k int, dim int, a_group_ratio double, a_centroid_ratio double, "
    "val_min double, val_max double, std_dev double, random_state bigint, output_path string"
)


def _specs(spark, rows):
    return spark.createDataFrame(rows, SPEC_SCHEMA)


def test_permutation_positions(spark):
    rows = [(s, i % 7, float(i)) for s in (1, 2) for i in range(300 if s == 1 else 5)]
    rows += [(1, 3, 3.0)]  # a repeated row
    df = spark.createDataFrame(rows, "set_id bigint, point_id bigint, x double")
    out = permute(df, "set_id", 42, ["point_id", "x"]).collect()
    for s, n in ((1, 301), (2, 5)):
        pos = sorted(r.pos for r in out if r.set_id == s)
        assert pos == list(range(n))
    assert Counter((r.set_id, r.point_id, r.x) for r in out) == Counter(rows)
    again = permute(df.repartition(4), "set_id", 42, ["point_id", "x"]).collect()

    def placed(result):
        # The two copies of the repeated row may trade places; every other row may not move.
        return sorted(((r.set_id, r.point_id, r.x), r.pos) for r in result if (r.set_id, r.point_id, r.x) != (1, 3, 3.0))

    assert placed(out) == placed(again)


def test_lines_are_delivered_to_any_folder_and_replace_what_was_there(spark, tmp_path):
    from equimeans.sources.text import deliver_lines

    folders = {1: f"{tmp_path}/it's one/points.txt", 2: f"{tmp_path}/two"}
    for run in range(2):
        lines = spark.range(100).selectExpr("id % 2 + 1 AS part", f"concat(id, ' {run}') AS line").repartition(3)
        deliver_lines(lines, folders, f"{tmp_path}/scratch-{run}")
        for part, folder in folders.items():
            assert sorted(r.value for r in spark.read.text(folder).collect()) == sorted(f"{i} {run}" for i in range(part - 1, 100, 2))
