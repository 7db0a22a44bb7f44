import gzip
import hashlib
import io
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bellwether.llm.warc import (
    MAX_LOADED_BYTES,
    PLACEHOLDER_URL,
    build_catalogue,
    read_warc,
    write_warc,
)
from bellwether.llm.warc_format import (
    FormatError,
    encode_chunked,
    extract_http_payload,
    iter_records,
    segments,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import rows_of, session_settings

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 6, 26, 12, tzinfo=UTC)
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_record_segments(name, block, segment_bytes=20, **extra_headers):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2024-06-26T12:00:00Z",
        "WARC-Target-URI": name,
        "Content-Type": "application/http",
    }
    return list(segments(headers | extra_headers, block, segment_bytes))


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS + encode_chunked(payload, chunk_bytes)
        )
        == payload
    )


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADERS
            + b"A;x=1\r\n0123456789\r\n00\r\nExpires: never\r\n\r\n"
        )
        == b"0123456789"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n1\r\na") == b"1\r\na"


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nab", b"1\r\nab\r\n0\r\n\r\n", b"1\r\na\r\n", b"-1\r\na\r\n0\r\n\r\n"],
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(FormatError):
        extract_http_payload(CHUNKED_RESPONSE_HEADERS + body)


def test_parses_folded_and_mixed_case_headers():
    archive = b"WARC/1.0\r\nwarc-TYPE:\r\n  meta\r\n\tdata\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    records = iter_records(io.BufferedReader(io.BytesIO(archive)))
    assert list(records) == [({"warc-type": "meta data", "content-length": "2"}, b"hi")]


def test_io_error_is_not_treated_as_archive_corruption():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            if self.tell():
                raise OSError("staged failure")
            return super().readinto(buffer)

    with pytest.raises(OSError, match="staged failure"):
        list(iter_records(io.BufferedReader(FailingStream(b"WARC/1.1\r\n"))))


def test_streams_archives_exceeding_spark_binary_file_limit(spark, tmp_path):
    first_segment, *continuations = make_record_segments(
        "page", CHUNKED_RESPONSE_HEADERS + encode_chunked(bytes(range(256)) * 9, 100)
    )
    (tmp_path / "small.warc").write_bytes(first_segment)
    (tmp_path / "large é%41+.warc.gz").write_bytes(
        b"".join(map(gzip.compress, continuations))
    )
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        records_df = read_warc(spark, str(tmp_path), max_loaded_bytes=1000)
        assert rows_of(records_df, "record_id", "status", "payload") == [
            ("page", "ok", bytes(range(256)) * 9)
        ]


def test_pages_round_trip_through_small_segments(spark, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, "WARC/1.1\r\n\r\n0\r\n\r\n" * 9]
    pages = [
        (page_id, f"http://example.com/{page_id} é\r\nWARC-Type: x", html)
        for page_id, html in enumerate(bodies)
    ]
    write_warc(
        with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)),
        str(tmp_path / "out"),
        NOON,
        61,
        7,
    )
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert rows_of(
        records_df, "page_id", "url", "payload", "captured_at", "status"
    ) == [
        (
            page_id,
            f"http://example.com/{page_id}%20%C3%A9%0D%0AWARC-Type:%20x",
            (html or "").encode(),
            NOON,
            "ok",
        )
        for page_id, html in enumerate(bodies)
    ]
    archives = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("part-*.warc.gz")
    )
    assert archives.startswith(b"WARC/1.1\r\n")
    assert archives.count(b"WARC-Segment-Total-Length") == len(bodies)


def test_revisit_records_handle_ties_nulls_and_duplicate_rows(
    spark, tmp_path, as_if_huge
):
    large_html, small_html = "é" * 50, "x" * 99
    pages = [
        (7, "u", large_html),
        (3, "u", large_html),
        (3, "u", large_html),
        (None, None, large_html),
        (1, "u", small_html),
        (2, "u", small_html),
    ]
    write_warc(
        table(spark, pages, PAGES_SCHEMA), str(tmp_path / "out"), NOON, segment_bytes=64
    )
    large_digest, small_digest = (
        hashlib.sha256(html.encode()).hexdigest() for html in (large_html, small_html)
    )
    assert rows_of(build_catalogue(read_warc(spark, str(tmp_path / "out")))) == [
        (1, 99, small_digest, "response", None, "u", "ok"),
        (2, 99, small_digest, "response", None, "u", "ok"),
        (3, 100, large_digest, "response", None, "u", "ok"),
        (3, 100, large_digest, "response", None, "u", "ok"),
        (7, 100, large_digest, "revisit", 3, "u", "ok"),
        (None, 100, large_digest, "revisit", 3, PLACEHOLDER_URL, "ok"),
    ]


@pytest.mark.parametrize(
    "max_loaded_bytes", [MAX_LOADED_BYTES, 0], ids=["loaded", "streamed"]
)
def test_reassembles_segments_across_files_and_reports_errors(
    spark, tmp_path, max_loaded_bytes
):
    # These records are deliberately corrupted for the test.
    message = CHUNKED_RESPONSE_HEADERS + encode_chunked(b"the whole payload", 5)
    segments_by_id = {
        record_id: make_record_segments(record_id, message)
        for record_id in ("good", "gap", "headless", "endless", "twice", "short")
    }
    input_segments = [
        *segments_by_id["good"],
        segments_by_id["good"][1],
        *segments_by_id["gap"][::2],
        *segments_by_id["headless"][1:],
        *segments_by_id["endless"][:-1],
        *segments_by_id["twice"],
        make_record_segments("twice", message.upper())[1],
        *segments_by_id["short"][:-1],
        segments_by_id["short"][-1].replace(b"Total-Length: ", b"Total-Length: 1"),
        *make_record_segments("cut", message[:-9]),
        *make_record_segments(
            "forged", message, **{"WARC-Payload-Digest": "sha256:" + "0" * 64}
        ),
        *make_record_segments(
            "lost",
            CHUNKED_RESPONSE_HEADERS,
            **{"WARC-Type": "revisit", "WARC-Refers-To": "gap"},
        ),
    ][::-1]
    (tmp_path / "a.warc").write_bytes(
        b"".join(input_segments[::2])
        + b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\nx"
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(input_segments[1::2])))
    records_df = read_warc(spark, str(tmp_path), max_loaded_bytes)
    assert rows_of(records_df, "record_id", "status", "payload") == [
        ("cut", "bad_framing", None),
        ("endless", "missing_segments", None),
        ("forged", "ok", b"the whole payload"),
        ("gap", "missing_segments", None),
        ("good", "ok", b"the whole payload"),
        ("headless", "missing_segments", None),
        ("lost", "ok", None),
        ("short", "wrong_length", None),
        ("twice", "conflicting_segments", None),
        (None, "damaged_archive", None),
    ]
    status_by_url = dict(rows_of(build_catalogue(records_df), "url", "status"))
    assert len(status_by_url) == 10
    assert (status_by_url["good"], status_by_url["forged"], status_by_url["lost"]) == (
        "ok",
        "wrong_digest",
        "missing_response",
    )
