"""Tests for listing, reading and writing files on mounted filesystems and on storage accessible only through Spark."""

import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from phreatic.sources.folders import (
    LISTING_PAGE_SIZE,
    file_name,
    list_pages,
    read_folder,
    write_archives,
)
from tests.support import assert_same_rows, make_df
from tests.workbooks import build_workbook


def test_large_folder_listing_is_paginated(spark, tmp_path):
    (large_dir := tmp_path / "wells").mkdir()
    for i in range(100_000):
        os.close(os.open(f"{large_dir}/{'._w'[i % 3]}{i}.xlsx", os.O_CREAT))
    (large_dir / "full.xlsx").write_bytes(b"body")
    assert [
        len(page) for page in list_pages(str(tmp_path), ["wells"], LISTING_PAGE_SIZE)
    ] == [LISTING_PAGE_SIZE] * 10 + [1]

    files_df = read_folder(spark, str(tmp_path)).select(
        "file_path", "n_bytes", spark_partition_id().alias("task")
    )
    n_files, n_bytes, n_tasks = files_df.agg(
        count_distinct("file_path"), F.sum("n_bytes"), F.max("task") + 1
    ).first()
    assert (n_files, n_bytes) == (100_001, 4) and n_tasks >= 8


def test_read_folder_returns_all_files_with_modification_time(spark, tmp_path, address):
    bodies = {
        "a": b"1",
        "wells/ñ 100% [b].xlsx": b"22",
        "wells/_c": b"333",
        "wells/empty": b"",
        ".deep/er/d": b"4",
    }
    for path, body in bodies.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(body)
        os.utime(tmp_path / path, (0, 86_400))
    (tmp_path / "nothing").mkdir()
    expected = [
        (path, datetime(1970, 1, 2), len(body), body) for path, body in bodies.items()
    ]
    assert_same_rows(read_folder(spark, address(tmp_path), page_entries=2), expected)
    assert read_folder(spark, address(tmp_path / "nothing")).collect() == []


def test_file_contents_are_not_shuffled_or_broadcast(spark, tmp_path, address):
    (tmp_path / "a.xlsx").write_bytes(b"1")
    nodes = [
        read_folder(spark, address(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    ]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    exchange_schemas = [
        node.schema().catalogString() for node in nodes if "Exchange" in node.nodeName()
    ]
    assert exchange_schemas and not any(
        "binary" in schema for schema in exchange_schemas
    )


def test_write_archives_overwrites_only_target_files(spark, tmp_path, address):
    (tmp_path / "wells").mkdir()
    for name in ("old.xlsx", "notes.txt"):
        (tmp_path / "wells" / name).write_bytes(b"earlier")
    bodies = {
        path: build_workbook({"S": [[path]]})
        for path in ("wells/old.xlsx", "meteo/ñ 5%25.xlsx", "meteo/_x.xlsx")
    }
    written_df = write_archives(
        make_df(spark, "staged_workbooks", bodies.items()), address(tmp_path)
    )
    assert_same_rows(written_df, zip(bodies))
    files = [
        path for path in tmp_path.rglob("*") if path.is_file() and path.suffix != ".crc"
    ]
    actual = {str(path.relative_to(tmp_path)): path.read_bytes() for path in files}
    assert actual == bodies | {"wells/notes.txt": b"earlier"}
    with pytest.raises(PySparkException, match="not a path within the folder"):
        write_archives(
            make_df(spark, "staged_workbooks", [("wells/../../x", b"\0")]),
            address(tmp_path),
        )


def test_safe_file_names_are_unique_for_distinct_inputs(spark):
    texts = ["PZ-1. Ñ", "a/b", "a%2Fb", "a\\b:c\n", "", "🙂" * 90, "🙂" * 91]
    file_names = dict(
        make_df(spark, "text string", zip(texts))
        .select("text", file_name(col("text")))
        .collect()
    )
    assert [file_names[text] for text in texts[:5]] == [
        "PZ-1. Ñ",
        "a%2Fb",
        "a%252Fb",
        "a%5Cb%3Ac%0A",
        "",
    ]
    assert (
        len(set(file_names.values())) == len(texts)
        and max(len(name.encode()) for name in file_names.values()) <= 200
    )
