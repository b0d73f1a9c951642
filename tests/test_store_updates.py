"""Tests for the shuffles and scans in the query plan when a keyed store is read after updates."""

from phreatic.sources.store import KeyedStore
from phreatic.streaming.wells import start_daily_logger_levels_job
from tests.support import assert_same_rows, day, make_df
from tests.test_streaming import Inbox, make_timestamp

SCHEMA = "id string, value double"


def get_plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_latest_write_is_unioned_after_join(spark, tmp_path, capsys):
    store = KeyedStore(spark, str(tmp_path), SCHEMA, ["id"])
    store.replace(
        make_df(spark, SCHEMA, [("a", 1.0), ("b", 1.0), ("c", 1.0), (None, 1.0)])
    )
    store.replace(make_df(spark, SCHEMA, [("b", 2.0), ("c", 2.0)]))
    store.replace(make_df(spark, SCHEMA, [("c", 3.0), ("c", 3.0), (None, 3.0)]))
    store.replace(make_df(spark, SCHEMA, [("d", 4.0), ("d", 4.0), (None, 4.0)]))
    assert "Union" in get_plan_text(store.read(), capsys).partition("Join")[0]
    expected = [
        ("a", 1.0),
        ("b", 2.0),
        *[("c", 3.0), ("d", 4.0)] * 2,
        (None, 1.0),
        (None, 3.0),
        (None, 4.0),
    ]
    assert_same_rows(store.read(), expected)


def test_daily_levels_from_similar_sized_batches_are_read_in_one_scan(
    spark, tmp_path, capsys
):
    inbox = Inbox(spark, tmp_path, "logger_readings")
    job = start_daily_logger_levels_job(inbox.stream, str(tmp_path))
    for level in "123":
        inbox.deliver(
            *[
                (well, make_timestamp(0), level, make_timestamp(1))
                for well in ("W", "W", None, f"only {level}")
            ]
        )
        job.catch_up()
    assert get_plan_text(job.table(), capsys).count("FileScan") == 1
    single_batch_rows = [
        (f"only {n}", day(0), 1, float(n), float(n), float(n)) for n in (1, 2, 3)
    ]
    null_id_rows = [(None, day(0), n, (n + 1) / 2, 1.0, float(n)) for n in (1, 2, 3)]
    assert_same_rows(
        job.table(),
        [("W", day(0), 6, 2.0, 1.0, 3.0), *single_batch_rows, *null_id_rows],
    )


def test_small_updates_to_large_store_use_join_instead_of_window(
    spark, tmp_path, capsys
):
    store = KeyedStore(spark, str(tmp_path), SCHEMA, ["id"], one_row_per_key=True)
    store.replace(
        spark.range(20_000).selectExpr("string(id) AS id", "double(id) AS value")
    )
    store.replace(make_df(spark, SCHEMA, [("7", -1.0)]))
    store.replace(make_df(spark, SCHEMA, []))
    assert "Window" not in get_plan_text(store.read(), capsys)
    assert_same_rows(store.read().filter("id IN ('7', '8')"), [("7", -1.0), ("8", 8.0)])
