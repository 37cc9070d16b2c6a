"""Shared-folder helpers used for checkpoints, written tables and shipping."""

import uuid

import pytest

from equimeans.workspace import (
    bounded_rows,
    list_names,
    output_path,
    read_small_file,
    remove_path,
    work_dir,
    write_small_file,
)


def test_small_files_round_trip_and_removal(spark):
    folder = f"{work_dir(spark)}/equimeans/test-{uuid.uuid4().hex}"
    text = '{"round": 3, "label": "\\u00c5 \\u2212"}'
    write_small_file(spark, f"{folder}/state.json", text)
    write_small_file(spark, f"{folder}/state.json", text + " ")
    assert read_small_file(spark, f"{folder}/state.json") == text + " "
    assert [n for n in list_names(spark, folder) if not n.startswith(".")] == ["state.json"]
    remove_path(spark, folder)
    assert list_names(spark, folder) == []


def test_output_folder_follows_the_setting(spark):
    before = spark.conf.get("equimeans.output.dir")
    try:
        spark.conf.set("equimeans.output.dir", "/somewhere/else")
        assert output_path(spark, "t") == "/somewhere/else/t"
    finally:
        spark.conf.set("equimeans.output.dir", before)


def test_bounded_rows_refuses_large_tables(spark):
    df = spark.range(10)
    assert bounded_rows(df, 10, "ten") == 10
    with pytest.raises(ValueError):
        bounded_rows(df, 9, "ten")
