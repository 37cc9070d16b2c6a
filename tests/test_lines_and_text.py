"""Delivered lines: parsing rules, first-copy counting and the text round trip."""

import pytest
from pyspark.sql import functions as F

from equimeans.sources.lines import counted_lines, parse_lines
from equimeans.sources.text import point_lines

SETS = [(1, 2)]


def _parse(spark, lines):
    sets = spark.createDataFrame(SETS, "set_id bigint, dim int")
    rows = [(s, "f.csv", i + 1, line, "2026-01-01 00:00:00") for i, (s, line) in enumerate(lines)]
    df = spark.createDataFrame(rows, "set_id bigint, file_name string, line_no bigint, line string, arrived_at string")
    df = df.withColumn("arrived_at", F.to_timestamp("arrived_at"))
    return {r.line_no: r for r in parse_lines(df, sets).collect()}


def test_reasons_in_order(spark):
    # Made-up delivered lines, including deliberately broken ones.
    lines = [
        (1, "40.7267,-74.0,A"),
        (1, "x1,x2,label"),
        (1, ""),
        (1, "1.0,A"),
        (1, "nan,1.0,A"),
        (1, "Infinity,1.0,B"),
        (1, "1e400,1.0,B"),
        (1, "\u22121.0,2.0,A"),
        (1, " 3 , 3.0 ,B"),
        (1, "1.500000e-05,-2.5000E+03,A"),
        (1, "1.0,2.0,A\r"),
        (9, "1.0,2.0,A"),
        (1, "\ufeff1.0,2.0,A"),
        (1, "1.0,2.0, A"),
        (1, "1.0;2.0;A"),
        (1, "n/a,2.0,A"),
        (1, "1d,2.0,A"),
        (1, "3.,.5,A"),
        (1, "x,inf,A"),
    ]
    got = _parse(spark, lines)
    reasons = [got[i + 1].reason for i in range(len(lines))]
    assert reasons == [
        "valid",
        "non_numeric",
        "wrong_dimension",
        "wrong_dimension",
        "non_finite",
        "non_finite",
        "non_finite",
        "non_numeric",
        "valid",
        "valid",
        "valid",
        "unknown_set",
        "non_numeric",
        "valid",
        "wrong_dimension",
        "non_numeric",
        "non_numeric",
        "valid",
        "non_numeric",
    ]
    assert got[10].features == [1.5e-05, -2500.0]
    assert got[9].features == [3.0, 3.0] and got[9].grp == "B"
    assert got[11].grp == "A"
    assert got[14].grp == " A"
    assert got[2].features is None and got[2].grp is None
    assert got[3].n_fields == 1


def test_exponent_and_plain_spellings_agree(spark):
    got = _parse(spark, [(1, "1.5e-05,0,A"), (1, "0.000015,0,A")])
    assert got[1].features == got[2].features


def test_first_copy_is_earliest_then_smallest_line(spark):
    sets = spark.createDataFrame(SETS, "set_id bigint, dim int")
    rows = [
        (1, "f", 1, "2.0,2.0,B", "2026-01-02 00:00:00"),
        (1, "f", 1, "1.0,1.0,A", "2026-01-01 00:00:00"),
        (1, "f", 2, "5.0,5.0,B", "2026-01-01 00:00:00"),
        (1, "f", 2, "4.0,4.0,A", "2026-01-01 00:00:00"),
        (1, "f", 2, "4.0,4.0,A", "2026-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "set_id bigint, file_name string, line_no bigint, line string, arrived_at string")
    df = df.withColumn("arrived_at", F.to_timestamp("arrived_at"))
    got = {r.line_no: r.line for r in counted_lines(parse_lines(df, sets)).collect()}
    assert got == {1: "1.0,1.0,A", 2: "4.0,4.0,A"}


def test_text_round_trip_is_exact(spark):
    values = [
        [0.1, -0.0],
        [1e-5, -2500.0],
        [40.72671234567891, -73.99999999999999],
        [1e300, 5e-324],
        [123456789.0, 3.0],
    ]
    labels = ["A", "B", " A", "\uff21", ""]
    pts = spark.createDataFrame(
        [(1, v, g) for v, g in zip(values, labels)] + [(1, [1.0, 1.0], "A,B")],
        "set_id bigint, features array<double>, grp string",
    )
    lines = point_lines(pts, ["set_id"]).collect()
    assert len(lines) == len(values)
    back = _parse(spark, [(1, r.line) for r in lines])
    pairs = sorted((tuple(r.features), r.grp) for r in back.values())
    assert all(r.reason == "valid" for r in back.values())
    assert pairs == sorted((tuple(v), g) for v, g in zip(values, labels))
    signs = [str(f) for r in back.values() for f in r.features if f == 0.0]
    assert "-0.0" in signs


@pytest.mark.parametrize("line", ["1.0,2.0,A", "1.0,2.0,A\r"])
def test_single_carriage_return_dropped(spark, line):
    assert _parse(spark, [(1, line)])[1].grp == "A"


def test_line_ends_inside_a_coordinate_are_not_numbers(spark):
    # Lines made up for the test, with line terminators where a number should end.
    sets = spark.createDataFrame([(1, 2)], "set_id bigint, dim int")
    texts = [f"{x}{end},2.0,A" for x in ("1.0", "nan") for end in ("\r", "\u0085", "\u2028", "\n")]
    lines = spark.createDataFrame([(1, "f", k, x, None) for k, x in enumerate(texts)], "set_id bigint, file_name string, line_no bigint, line string, arrived_at timestamp")
    found = parse_lines(lines, sets).collect()
    assert [r.reason for r in found] == ["non_numeric"] * len(texts)
    assert all(r.features is None for r in found)
