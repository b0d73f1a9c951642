"""Round-trip tests for WARC files. The pages, embedded fake records and corrupt files are synthetic."""

import gzip
import http.client

import pytest

from phreatic.llm.queries import archived_pages
from phreatic.llm.queries_sql import ARCHIVED_PAGES_SQL
from phreatic.llm.tables import SCHEMAS
from phreatic.llm.warc_reader import read_warc
from phreatic.llm.warc_writer import write_warc
from tests.llm.corpora import (
    run_corpus_sql,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, make_df


def make_warc_record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


@pytest.mark.parametrize("compress", [False, True])
def test_pages_round_trip_when_byte_ranges_split_records(spark, tmp_path, compress):
    fake_records = (make_warc_record(b"decoy") * 20).decode()
    pages = [
        (
            page_id,
            f"https://example.org/{page_id}",
            f"{generate_text(page_id, 9 * page_id)}{fake_records}",
        )
        for page_id in range(40)
    ]
    output_dir = str(tmp_path / "with space")
    files_df = write_warc(
        add_conflicting_columns(make_df(spark, SCHEMAS["pages"], pages)).repartition(3),
        output_dir,
        compress,
    )
    assert sum(file.n_records for file in files_df.collect()) == 40
    records_df = read_warc(spark, output_dir, range_bytes=700)
    assert_same_rows(
        records_df.selectExpr("bigint(fields['page-id'])", "url", "string(payload)"),
        pages,
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, SCHEMAS["pages"], []), output_dir)


def test_reads_nested_archives_as_payloads_and_reports_corrupt_records(spark, tmp_path):
    nested_archive = gzip.compress(make_warc_record(b"inner")) * 9
    valid_record = make_warc_record(b"good")
    (tmp_path / "nested.warc.gz").write_bytes(
        gzip.compress(make_warc_record(nested_archive), 0) + gzip.compress(valid_record)
    )
    (tmp_path / "cut.warc").write_bytes(
        valid_record + make_warc_record(valid_record * 9)[:-30]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk" + valid_record)
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path), range_bytes=200)
    expected = [
        ("nested.warc.gz", 0, nested_archive, None),
        (
            "nested.warc.gz",
            len(gzip.compress(make_warc_record(nested_archive), 0)),
            b"good",
            None,
        ),
        ("cut.warc", 0, b"good", None),
        ("cut.warc", len(valid_record), None, "no whole record"),
        ("junk.warc", 0, None, "no whole record"),
    ]
    assert_same_rows(
        records_df.selectExpr(
            "substring_index(path, '/', -1)", "offset", "payload", "error"
        ),
        expected,
    )


def test_duplicate_payloads_become_revisit_records(spark, tmp_path):
    htmls = [
        None,
        "",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        generate_text("long", 300_000),
        *["hot " * 40] * 600,
    ]
    pages = [
        (700 - i, None if i % 2 else "a\r\n\r\nb", html) for i, html in enumerate(htmls)
    ]
    corpus_dir = write_corpus(tmp_path, pages=[*pages, pages[2], (None, None, "no id")])
    result_df = archived_pages(spark, corpus_dir)
    assert_same_rows(result_df, run_corpus_sql(corpus_dir, ARCHIVED_PAGES_SQL))
    assert result_df.filter("record_type = 'revisit'").count() == 600


def test_output_is_sequentially_readable_with_stdlib(spark, tmp_path):
    pages = [
        (
            page_id,
            f"https://example.org/{page_id}",
            f"ñ {generate_text(page_id, page_id)}",
        )
        for page_id in range(9)
    ]
    write_warc(make_df(spark, SCHEMAS["pages"], pages), str(tmp_path / "archive"))
    actual = []
    for path in (tmp_path / "archive").iterdir():
        with gzip.open(path) as file:
            while file.readline() == b"WARC/1.1\r\n":
                headers = http.client.parse_headers(file)
                _, _, payload = file.read(int(headers["Content-Length"])).partition(
                    b"\r\n\r\n"
                )
                actual.append(
                    (
                        int(headers["Page-ID"]),
                        headers["WARC-Target-URI"],
                        payload.decode(),
                    )
                )
                assert file.read(4) == b"\r\n\r\n"
    assert_same_rows(actual, pages)


def test_reads_in_parallel_and_handles_very_long_headers(spark, tmp_path):
    pages = [
        (page_id, "https://example.org/" + "x" * (5 << 20 if page_id == 0 else 5), "")
        for page_id in range(12)
    ]
    write_warc(
        make_df(spark, SCHEMAS["pages"], pages).repartition(6),
        str(tmp_path / "archive"),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = (
            read_warc(spark, str(tmp_path / "archive"))
            .selectExpr("url", "spark_partition_id()")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(url for url, _ in rows) == sorted(url for _, url, _ in pages)
    assert len({partition_id for _, partition_id in rows}) > 1


def test_sample_pages_match_reference_sql(spark, data_dir):
    assert_same_rows(
        archived_pages(spark, data_dir), run_corpus_sql(data_dir, ARCHIVED_PAGES_SQL)
    )
