"""Test WARC write/read round trips. All pages and forged records are synthetic."""

import gzip
from datetime import UTC, datetime
from hashlib import sha256
from itertools import accumulate

import pytest

from hubwright.llm import duckdb_sql, queries
from hubwright.llm.warc_reader import list_archives, read_warc
from hubwright.llm.warc_records import serialize
from hubwright.llm.warc_writer import write_warc
from tests.comparing import assert_matches_sql, collect_sorted_tuples
from tests.llm.samples import generate_text

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FORGED_RECORD = serialize({"WARC-Type": "response", "Page-ID": "666"}, b"forged")


def stored(record: bytes) -> bytes:
    """Wrap the record in an uncompressed gzip member so that its bytes appear verbatim."""
    return gzip.compress(record, compresslevel=0)


def test_round_trip_preserves_all_pages(spark, sample_dir):
    actual_df = queries.warc_round_trip(spark, sample_dir)
    assert_matches_sql(actual_df, sample_dir, duckdb_sql.WARC_ROUND_TRIP)


def test_round_trip_preserves_edge_case_pages_and_revisits(
    spark, frame, with_clashing_columns, tmp_path
):
    bodies = [
        None,
        "",
        "x" * 99,
        "é" * 50,
        FORGED_RECORD.decode() * 3,
        "\r\n\r\n",
        generate_text(1, 1_500_000),
    ]
    urls = [
        None,
        "http://a.example/\r\nWARC-Type: revisit",
        "http://b.example/" + "ü" * 50_000,
    ]
    pages = [(-n, urls[n % 3], body) for n, body in enumerate(bodies * 3)]
    pages_df = with_clashing_columns(frame(PAGES_SCHEMA, *pages)).repartition(3)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    actual_df = queries.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(actual_df, tmp_path, duckdb_sql.WARC_ROUND_TRIP)


@pytest.mark.parametrize("compress", [False, True])
def test_written_bytes_follow_warc_format(spark, frame, tmp_path, compress):
    page = (1, "http://a.example/", "hi")
    output_dir = tmp_path / "a b%20"
    pages_df = frame(PAGES_SCHEMA, page, page, (None, "http://b.example/", "no id"))
    write_warc(
        pages_df, str(output_dir), datetime(2030, 1, 2, tzinfo=UTC), compress=compress
    )
    (archive_path,) = output_dir.iterdir()
    content = (
        gzip.decompress(archive_path.read_bytes())
        if compress
        else archive_path.read_bytes()
    )
    header, block = content.split(b"\r\n\r\n", 1)
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 2030-01-02T00:00:00Z" in header
    assert f"WARC-Payload-Digest: sha256:{sha256(b'hi').hexdigest()}".encode() in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\nhi\r\n\r\n"
    )
    actual_df = read_warc(list_archives(spark, str(output_dir)))
    assert collect_sorted_tuples(actual_df, "target_uri", "payload") == [
        ("http://a.example/", b"hi")
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


@pytest.mark.parametrize(("name", "wrap"), [("a.warc", bytes), ("a.warc.gz", stored)])
@pytest.mark.parametrize("range_bytes", [61, 700, 10**6])
def test_records_embedded_in_payloads_are_not_parsed(
    spark, tmp_path, name, wrap, range_bytes
):
    # The last forged record ends where its enclosing record does, so a real record follows it.
    blocks = [
        b"plain",
        wrap(FORGED_RECORD) * 20,
        b"",
        b"WARC/1.1\r\n\x1f\x8b\x08",
        FORGED_RECORD[:-4],
    ] * 2
    records = [wrap(serialize({"WARC-Type": "resource"}, block)) for block in blocks]
    (tmp_path / name).write_bytes(b"".join(records))
    actual_df = read_warc(list_archives(spark, str(tmp_path)), range_bytes)
    offsets = accumulate(map(len, records), initial=0)
    assert collect_sorted_tuples(actual_df, "offset", "payload") == list(
        zip(offsets, blocks)
    )


@pytest.mark.parametrize(
    ("name", "wrap"), [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_truncated_archive_raises_error(spark, tmp_path, name, wrap):
    (tmp_path / name).write_bytes((wrap(FORGED_RECORD) * 4)[:-9])
    with pytest.raises(
        ValueError, match=f"no whole record at offset {3 * len(wrap(FORGED_RECORD))}"
    ):
        read_warc(list_archives(spark, str(tmp_path)), range_bytes=100)


def test_empty_input_produces_no_files_or_records(frame, tmp_path):
    assert read_warc(write_warc(frame(PAGES_SCHEMA), str(tmp_path))).isEmpty()
    assert not list(tmp_path.iterdir())
