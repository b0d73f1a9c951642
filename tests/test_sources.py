"""Tests for catalogs, workbooks, downloads, tables and keyed stores."""

import socket
import threading
import time
import urllib.error
from collections import Counter
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import yaml
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from phreatic.queries.catalog import catalog_rejects, catalog_scan
from phreatic.sources import files
from phreatic.sources.catalogs import read_yaml_catalog
from phreatic.sources.downloads import (
    Downloader,
    HttpSource,
    HostQuota,
    fetch_concurrently,
)
from phreatic.sources.store import KeyedStore, get_max_per_key
from phreatic.sources.tables import has_table, open_table, recover_table, write_table
from tests.support import assert_same_rows, day, make_df, read_rows, write_tables


def test_catalog_scan_casts_valid_entries_and_rejects_invalid_ones(spark, tmp_path):
    # The malformed lists are synthetic test data.
    entries = (
        "# planned\r\n"
        "- {station_id: 7, utm_east: 1, utm_north: '2', note: [x]}\r\n"
        "- url: u\r\n"
        "- just text\r\n"
        "- station_id: ' Ñ #1 '\r\n  subsystem: null\r\n  system: 3\r\n  utm_east: true\r\n  utm_north: 2.5\r\n"
    )
    bodies = {
        "a": entries,
        "b": "",
        "c": "key: value",
        "d": "- station_id: A\n- {broken",
        "e": "- station_id: 2024-13-45",
    }
    input_dir = write_tables(
        tmp_path, catalog_files=[(path, "wells", body) for path, body in bodies.items()]
    )
    expected = [
        ("a", 1, "wells", "7", None, None, "", 1.0, None),
        ("a", 4, "wells", " Ñ #1 ", None, "3", "", None, 2.5),
    ]
    assert_same_rows(catalog_scan(spark, input_dir), expected)
    rejected_files = [
        ("b", None, "empty"),
        ("c", None, "not_a_list"),
        ("d", None, "malformed"),
        ("e", None, "malformed"),
    ]
    assert_same_rows(
        catalog_rejects(spark, input_dir),
        [("a", 2, "no_id"), ("a", 3, "no_id"), *rejected_files],
    )


def test_catalog_scan_finds_every_listed_station(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "catalog_files"):
        try:
            items = yaml.safe_load(file["body"])
        except yaml.YAMLError:
            continue
        for position, item in enumerate(
            items if isinstance(items, list) else [], start=1
        ):
            if item.get("station_id") is not None:
                expected.append(
                    (
                        file["file_path"],
                        position,
                        str(item["station_id"]),
                        item.get("system"),
                    )
                )
    assert_same_rows(
        catalog_scan(spark, data_dir).select(
            "file_path", "entry_pos", "station_id", "system"
        ),
        expected,
    )


def test_read_yaml_catalog_preserves_entry_order(spark, tmp_path):
    (tmp_path / "wells.yaml").write_text("- station_id: B\n- station_id: A\n")
    (tmp_path / "meteo.yaml").write_text("- station_id: M\n")
    entries = read_yaml_catalog(spark, str(tmp_path)).select(
        "entry_no", "station_type", "station_id"
    )
    assert_same_rows(entries, [(1, "wells", "B"), (2, "meteo", "M"), (3, "wells", "A")])


def make_failing_transport(
    error: Exception, n_failures: int, call_counts: Counter, name: str
):
    """Return a transport that raises ``error`` on its first ``n_failures`` calls."""

    def transport(url: str, timeout: float) -> bytes:
        call_counts[name] += 1
        if call_counts[name] <= n_failures:
            raise error
        return f"{name} {url} {timeout}".encode()

    return transport


@pytest.mark.parametrize(
    ("error", "n_failures", "fallback_failures", "expected_calls", "outcome"),
    [
        (
            ConnectionResetError(),
            4,
            0,
            {"direct": 5},
            b"direct https://host.example/a%20%C3%B1.xlsx 15",
        ),
        (
            ConnectionResetError(),
            5,
            0,
            {"direct": 5, "fallback": 1},
            b"fallback https://host.example/a%20%C3%B1.xlsx 15",
        ),
        (
            urllib.error.URLError(TimeoutError()),
            9,
            9,
            {"direct": 5, "fallback": 1},
            "timeout",
        ),
        (
            urllib.error.HTTPError("", 503, "busy", None, None),
            9,
            9,
            {"direct": 5, "fallback": 1},
            "unreachable",
        ),
        (
            urllib.error.HTTPError("", 404, "gone", None, None),
            9,
            9,
            {"direct": 1, "fallback": 1},
            "unreachable",
        ),
    ],
)
def test_downloads_are_retried_and_fall_back_once(
    error, n_failures, fallback_failures, expected_calls, outcome
):
    call_counts = Counter()
    direct = make_failing_transport(error, n_failures, call_counts, "direct")
    fallback = make_failing_transport(error, fallback_failures, call_counts, "fallback")
    response = Downloader(direct, fallback, timeout=15, retries=4, backoff=0).answer(
        "https://host.example/a ñ.xlsx"
    )
    assert call_counts == expected_calls
    assert (response.get("body") or response["failure"][0]) == outcome


def test_dns_failure_does_not_affect_subsequent_urls():
    transport = make_failing_transport(
        urllib.error.URLError(socket.gaierror()), 6, Counter(), "any"
    )
    downloader = Downloader(transport, transport, timeout=15, retries=4, backoff=0)
    first, *rest = [downloader.answer(f"https://host.example/{i}") for i in range(100)]
    assert first["failure"][0] == "unreachable" and all(
        "body" in response for response in rest
    )


def test_fetch_deduplicates_urls_and_rejects_non_http_schemes(spark):
    def echo_transport(url: str, timeout: float) -> bytes:
        return url.encode()

    http_urls = [f"https://host.example/{i}" for i in range(40)]
    urls = make_df(
        spark,
        "url string",
        [(url,) for url in [*http_urls, *http_urls, None, "file:///data/private.xlsx"]],
    )
    responses = (
        HttpSource(lambda: (echo_transport, echo_transport), connections=2)
        .fetch(urls, 15, 4)
        .select("url", "body", "failure.status")
    )
    rejected = [
        (None, None, "unreachable"),
        ("file:///data/private.xlsx", None, "unreachable"),
    ]
    assert_same_rows(
        responses, [*((url, url.encode(), None) for url in http_urls), *rejected]
    )


def test_fetch_respects_per_host_connection_limit_and_retries_every_url(spark):
    def create_transports():
        calls = {}

        def flaky_transport(url: str, timeout: float) -> bytes:
            start_time = time.time()
            time.sleep(0.05)
            calls.setdefault(url, []).append(f"{start_time} {time.time()}")
            if len(calls[url]) < 3:
                raise ConnectionResetError
            return ",".join(calls[url]).encode()

        return flaky_transport, flaky_transport

    # The username is synthetic test data.
    base_urls = [
        "https://one.example",
        "http://ONE.example.:8080",
        "https://me@one.example",
        "https://two.example",
    ]
    urls = make_df(
        spark, "url string", [(f"{base_urls[i % 4]}/{i}",) for i in range(60)]
    )
    responses = (
        HttpSource(create_transports, host_connections=9).fetch(urls, 15, 1).collect()
    )
    assert len(responses) == 60 and not any(response.failure for response in responses)

    def get_peak_concurrency(host: str) -> int:
        intervals = [
            call.split()
            for row in responses
            if host in row.url.lower()
            for call in row.body.decode().split(",")
        ]
        return max(
            sum(float(start) <= float(ts) < float(end) for start, end in intervals)
            for ts, _ in intervals
        )

    assert (
        3 < get_peak_concurrency("one.example") <= 9
        and get_peak_concurrency("two.example") <= 9
    )


def test_backoff_releases_connection_and_preserves_retry_schedule(spark):
    def create_transports():
        calls = {}

        def failing_transport(url: str, timeout: float) -> bytes:
            calls.setdefault(url, []).append(time.monotonic())
            raise ConnectionRefusedError

        def report_call_times(url: str, timeout: float) -> bytes:
            return " ".join(map(str, [*calls[url], time.monotonic()])).encode()

        return failing_transport, report_call_times

    urls = make_df(
        spark, "url string", [(f"https://one.example/{i}",) for i in range(6)]
    )
    responses = (
        HttpSource(create_transports, host_connections=1).fetch(urls, 15, 4).collect()
    )
    call_times = [list(map(float, response.body.split())) for response in responses]
    assert [len(times) for times in call_times] == [6] * 6
    assert all(
        times[attempt + 1] - times[attempt] >= 0.05 * 2**attempt
        for times in call_times
        for attempt in range(5)
    )
    assert max(times[0] for times in call_times) < min(
        times[-1] for times in call_times
    )


def test_rate_limited_request_holds_connection_during_backoff():
    def rate_limited_transport(url: str, timeout: float) -> bytes:
        raise urllib.error.HTTPError(url, 429, "too many requests", None, None)

    start_time = time.monotonic()
    retry = Downloader(
        rate_limited_transport, rate_limited_transport, timeout=15, retries=4
    ).attempt("https://one.example/a")
    assert retry.pause == 0 and time.monotonic() - start_time >= 0.05


def test_slow_url_does_not_block_other_requests():
    others_done = threading.Event()
    requests = [
        (url, HostQuota("host", 0, 2)) for url in ["slow", *map(str, range(50))]
    ]
    responses = []
    for batch in fetch_concurrently(
        requests,
        lambda url: {"url": url, "ok": url != "slow" or others_done.wait(20)},
        4,
    ):
        responses += batch
        if len(responses) == 50:
            others_done.set()
    assert len(responses) == 51 and responses[-1] == {"url": "slow", "ok": True}


STORE_SCHEMA = "key string, value int"


def test_store_replaces_all_rows_per_key_and_ignores_replayed_versions(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), STORE_SCHEMA, ["key"])
    assert store.read().isEmpty()
    store.replace(
        make_df(spark, STORE_SCHEMA, [("a", 1), ("a", 2), ("b", 3), ("b", 3)])
    )
    store.replace(make_df(spark, STORE_SCHEMA, [("a", 4), ("c", 5)]))
    store.replace(make_df(spark, STORE_SCHEMA, [("b", 6)]), version=1)
    assert_same_rows(
        store.read_with_versions(), [("a", 4, 1), ("b", 3, 0), ("b", 3, 0), ("c", 5, 1)]
    )


def test_store_does_not_commit_failed_write(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), STORE_SCHEMA, ["key"])
    store.replace(make_df(spark, STORE_SCHEMA, [("a", 1)]))
    with pytest.raises(PySparkException):
        store.replace(
            spark.range(8).selectExpr(
                "'a' AS key", "int(if(id = 7, raise_error('stop'), id)) AS value"
            )
        )
    assert store.version() == 0
    assert_same_rows(store.read(), [("a", 1)])


def test_store_compacts_small_updates_without_rewriting_base_files(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), STORE_SCHEMA, ["key"], max_folders=3)
    store.replace(
        spark.range(50_000).selectExpr(
            "if(id = 0, 'a', 'bulk') AS key", "int(id) AS value"
        )
    )
    base_files = set(store.read().inputFiles())
    for version, key in enumerate("abac", start=1):
        store.replace(make_df(spark, STORE_SCHEMA, [(key, -version)]))

    assert_same_rows(
        store.read_with_versions().filter("key <> 'bulk'"),
        [("b", -2, 2), ("a", -3, 3), ("c", -4, 4)],
    )
    active_files = set(store.read().inputFiles())
    obsolete_paths = store.obsolete_paths()
    assert base_files <= active_files
    assert len(obsolete_paths) == 6 and not any(
        path in file for path in obsolete_paths for file in active_files
    )


def test_failed_write_preserves_published_table(spark, tmp_path):
    output_dir = str(tmp_path)
    failing_df = spark.range(9).select(
        when(col("id") < 8, 1).otherwise(raise_error("stop"))
    )
    write_table(spark.range(2), output_dir, "wells_data")
    for name in ("wells_data", "meteo_data"):
        with pytest.raises(PySparkException):
            write_table(failing_df.toDF("id"), output_dir, name)
    assert read_rows(output_dir, "wells_data") == [
        {"id": 0},
        {"id": 1},
    ] and not has_table(spark, output_dir, "meteo_data")
    assert_same_rows(write_table(spark.range(5, 6), output_dir, "wells_data"), [(5,)])

    (tmp_path / "emptied.parquet").mkdir()
    (tmp_path / "wells_data.parquet" / "_temporary").mkdir()
    assert not has_table(spark, output_dir, "emptied") and not has_table(
        spark, output_dir, "wells_data"
    )


def test_table_swap_interrupted_at_any_rename_leaves_complete_version(
    spark, tmp_path, monkeypatch
):
    original_rename = files.rename
    old_df = spark.range(0, 2, 1, 2)
    new_df = spark.range(5, 7, 1, 2)

    def rename_file_by_file(session, source: str, target: str) -> None:
        """Simulate a non-atomic object store rename that is interrupted at step ``fail_at``."""
        if Path(source).is_dir():
            for name in files.list_markers(session, source):
                rename_file_by_file(session, f"{source}/{name}", f"{target}/{name}")
        elif next(rename_counter) == fail_at:
            raise InterruptedError
        else:
            original_rename(session, source, target)

    # Each version has three files, and a swap has two markers.
    for fail_at in range(8):
        output_dir, rename_counter = str(tmp_path / str(fail_at)), count()
        write_table(old_df, output_dir, "wells_data")
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            for module in ("files", "tables"):
                patch.setattr(f"phreatic.sources.{module}.rename", rename_file_by_file)
            write_table(new_df, output_dir, "wells_data")
        assert has_table(spark, output_dir, "wells_data")
        assert_same_rows(open_table(spark, output_dir, "wells_data"), [(5,), (6,)])
        if fail_at % 2:
            recover_table(spark, output_dir, "wells_data")
        else:
            write_table(
                open_table(spark, output_dir, "wells_data"), output_dir, "wells_data"
            )
        assert sorted(row["id"] for row in read_rows(output_dir, "wells_data")) == [
            5,
            6,
        ]
        assert not files.list_markers(spark, f"{output_dir}/_switching/wells_data")


def test_get_max_per_key_returns_maximum_across_writes(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), "id string, n bigint", ["id", "n"])
    for rows, expected in [
        ([("a", 5), ("b", 1)], [("a", 5), ("b", 1)]),
        ([("a", 2), ("b", 3)], [("a", 5), ("b", 3)]),
    ]:
        store.replace(make_df(spark, "id string, n bigint", rows))
        assert_same_rows(get_max_per_key(store, "id", "n"), expected)
