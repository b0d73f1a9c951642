"""Tests for physical plans, checkpoint locations and output file layout."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from phreatic.frames import materialize, materialize_parquet
from phreatic.queries import catalog, weather, wells
from phreatic.session import get_shared_folder


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query) -> str:
        result_df = query(spark, odd_dir)
        capsys.readouterr()
        result_df.explain("formatted")
        return capsys.readouterr().out.split("===== Subqueries")[0]

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_gap_limit_sweep_filters_to_run_boundaries_before_descending_sort(plan_of):
    nodes = plan_of(wells.gap_limit_sweep).split("\n\n")
    [desc_sort_idx] = [
        i
        for i, node in enumerate(nodes)
        if re.match(r"\(\d+\) Sort", node) and " DESC " in node
    ]
    window_idx = max(
        i
        for i, node in enumerate(nodes[:desc_sort_idx])
        if re.match(r"\(\d+\) Window", node)
    )
    assert count_plan_nodes("\n".join(nodes[window_idx:desc_sort_idx]), "Filter") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(weather.weather_features)
    assert (
        "ReadSchema: struct<meteo_id:string,ds:date,prec:double,t_prom:double,evap:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(ds)]" in plan
    assert "EqualTo(station_type,wells)" in plan_of(catalog.select_stations)


def test_date_range_is_pushed_down_to_measurement_scan(plan_of, spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", plan_of(weather.raw_vs_smoothed)
    )
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    [pushed_filters] = [filters for filters, schema in scans if "t_prom" in schema]
    assert (
        "GreaterThanOrEqual(ds,2023-01-01)" in pushed_filters
        and "LessThanOrEqual(ds,2024-12-31)" in pushed_filters
    )


def test_catalog_is_partially_deduplicated_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of(catalog.stale_stations))


def test_each_split_stores_each_well_in_one_file_sorted_by_date(spark, data_dir):
    seen_keys = set()
    for file in wells.train_test_split(spark, data_dir).inputFiles():
        rows = [
            (row["split"], row["well_id"], row["ds"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert rows == sorted(rows) and seen_keys.isdisjoint(row[:2] for row in rows)
        seen_keys.update(row[:2] for row in rows)
    assert seen_keys


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert all(
        str(checkpoint_dir) in file
        for file in materialize_parquet(spark.range(3)).inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
