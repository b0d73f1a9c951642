"""Compare grid and quadtree searches with brute force on data with skew, outliers and uneven date ranges."""

import random

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    spark_partition_id,
)

from phreatic.frames import spread
from phreatic.operators.tiling import (
    fan_out_join,
    salt_skewed_keys,
    tiled_join,
    with_position,
)
from phreatic.plans.downloading import join_responses
from phreatic.sources.tables import read_table
from tests.support import assert_same_rows, day, make_df, panel, write_tables


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory) -> str:
    rng = random.Random(3)

    def random_coordinates() -> tuple[float, float]:
        max_offset = rng.choice([0, 0, 40, 3000, 3000, 90_000, 390_000])
        return 500_000 + rng.uniform(
            -max_offset, max_offset
        ), 7_000_000 + 5 * rng.uniform(-max_offset, max_offset)

    def random_day_range(max_days: int) -> range:
        start = rng.randrange(60)
        return range(start, start + rng.randint(1, max_days))

    wells = [f"W{i}" for i in range(150)]
    stations = [f"M{i}" for i in range(200)]
    entries = [("wells", name) for name in [*wells, "too late"]] + [
        ("meteo", name) for name in stations
    ]
    return write_tables(
        tmp_path_factory.mktemp("scattered"),
        station_catalog=[
            (i, *entry, None, None, None, *random_coordinates())
            for i, entry in enumerate(entries)
        ],
        well_days=[
            ("too late", day(900)),
            *((well, day(offset)) for well in wells for offset in random_day_range(90)),
        ],
        meteo_days=[
            (station, day(offset), None, None, None, rng.choice([None, 1.0, 1.0]))
            for station in stations
            for offset in (
                random_day_range(20) if rng.random() < 0.04 else range(-5, 160)
            )
        ],
    )


def test_tiled_join_distributes_skewed_key_and_keeps_all_pairs(spark, capsys):
    left = spark.range(60).select(
        greatest(col("id") - 55, lit(0)).alias("key"), col("id").alias("a")
    )
    right = left.toDF("key", "b")
    joined = tiled_join(left, right, ["key"], "a", "b", tile=(8, 8))
    assert_same_rows(joined, left.join(right, "key"))
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    joined.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning(key" in line
    ]
    assert shuffles and all("_tile_row" in line for line in shuffles)


def test_skewed_key_shuffle_size_scales_with_rows_not_pairs(spark, monkeypatch):
    def count_shuffled_rows(size: int) -> int:
        counts = []

        def spread_spy(df, *keys):
            counts.append(df.count())
            return spread(df, *keys)

        monkeypatch.setattr("phreatic.operators.tiling.spread", spread_spy)
        left = spark.range(size).select(
            (col("id") < 0).alias("key"), col("id").alias("a")
        )
        joined = tiled_join(left, left.toDF("key", "b"), ["key"], "a", "b", tile=(1, 1))
        assert_same_rows(
            joined.agg(count("*"), count_distinct("a", "b")), [(size**2, size**2)]
        )
        return sum(counts)

    assert count_shuffled_rows(600) < 3.5 * count_shuffled_rows(200)


def test_enlarged_tiles_emit_all_pairs_in_narrow_strips(spark, monkeypatch):
    monkeypatch.setattr("phreatic.operators.tiling._TILES_PER_PARTITION", 1)
    rows = [
        *(("crowd", i) for i in range(200)),
        ("crowd", 7),
        ("crowd", None),
        ("lone", 0),
        (None, 0),
    ]
    left = make_df(
        spark, "key string, a int", rows + [("left only", i) for i in range(9)]
    )
    right = make_df(
        spark, "key string, b int", rows + [("right only", i) for i in range(9)]
    )
    pairs = tiled_join(
        left, right, ["key"], "a", "b", tile=(4, 2), in_strips=True
    ).collect()
    assert_same_rows(pairs, left.join(right, "key"))
    n_runs = sum(pair.a != next_pair.a for pair, next_pair in zip(pairs, pairs[1:]))
    assert len(pairs) < 4 * n_runs


def test_fan_out_join_splits_skewed_key_across_partitions(spark):
    stations = spark.range(100).select(
        (col("id") < 98).alias("url"), col("id").alias("station")
    )
    readings = spark.range(10).select(
        (col("id") < 5).alias("url"), col("id").alias("reading")
    )
    joined = fan_out_join(readings, stations, "url", "station", part_rows=4)
    assert_same_rows(joined, stations.join(readings, "url"))
    assert joined.select(spark_partition_id()).distinct().count() > 4


def test_join_responses_salts_shared_and_null_urls(spark):
    url = expr("CASE id % 3 WHEN 0 THEN 'shared' WHEN 1 THEN string(id) END")
    stations = spark.range(6000).select(col("id").alias("station_id"), url.alias("url"))
    statuses = {"shared": "fetched", None: "unreachable", "1": "timeout"}
    responses = make_df(spark, "url string, status string", statuses.items())
    expected = [(*station, statuses.get(station.url)) for station in stations.collect()]
    assert_same_rows(join_responses(stations, responses), expected)
    salted, replicated = salt_skewed_keys(stations, responses, "url", "station_id")
    assert (
        salted.groupBy("url", "_part").count().filter("count > 320").isEmpty()
        and replicated.count() == 8 + 8 + 1
    )


def test_positions_are_consecutive_across_partitions(spark):
    numbers = spark.range(300_000).select((col("id") * 7919 % 300_000).alias("n"))
    assert with_position(numbers, "n").filter("position <> n").isEmpty()
