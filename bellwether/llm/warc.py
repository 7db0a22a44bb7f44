"""Write web pages to WARC archives and read them back, reassembling segmented records."""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bellwether.batches import BATCH_BYTES, Columns, map_batches
from bellwether.functions.expressions import evaluated_once
from bellwether.llm.warc_format import (
    FormatError,
    encode_chunked,
    extract_http_payload,
    iter_records,
    segments,
)
from bellwether.operators.skew import salted_join
from bellwether.runtime import checkpoint_rows, register_module_by_value, stored

register_module_by_value(__name__)

# Each archive is read by a single task. This limit keeps it near 16 MB at typical compression ratios.
BATCHES_PER_ARCHIVE = 12
MAX_LOADED_BYTES = 128 * 2**20
PLACEHOLDER_URL = "about:invalid"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maps each column to its source WARC header. The page id is an extension field.
_RECORD_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "content_type": "content-type",
}
_HEADERS = _RECORD_HEADERS | {
    "origin_id": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new directory.

    A response stores the html as a chunked UTF-8 HTTP body and is split into continuation records if it exceeds
    ``segment_bytes``. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the others as revisit records that refer to it.

    A null html becomes an empty payload, a null url becomes ``PLACEHOLDER_URL``, and a null id sorts last. Rows tied
    for the smallest id are all responses, and duplicate rows are each written with the same record id. Empty input
    produces an empty archive, and extra columns are ignored. Spark commits the files, so task retries do not
    duplicate output.
    """
    payloads = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
    )
    # Record ids are name-based UUIDs, so a revisit can reference a response that has not been written yet.
    records = evaluated_once(payloads, digest=F.sha2("payload", 256)).withColumn(
        "record_id",
        F.regexp_replace(
            F.md5(F.to_json(F.struct("page_id", "url", "digest"))),
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
    )
    originals = stored(
        records.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr(
                "min(struct(page_id IS NULL AS last, page_id, record_id)) AS original"
            ),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    is_revisit = "original IS NOT NULL AND NOT page_id <=> original.page_id"
    output_records = salted_join(
        records, originals, ["digest"], "left", salt_by=["record_id"]
    ).selectExpr(
        "page_id",
        "url",
        "digest",
        "record_id",
        f"if({is_revisit}, original.record_id, NULL) AS refers_to",
        "payload",
    )
    serialise = partial(
        _serialise,
        f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        segment_bytes,
        chunk_bytes,
    )
    gzip_members = map_batches(output_records, serialise, "members binary").selectExpr(
        "CAST(members AS STRING)"
    )
    gzip_members.write.option("maxRecordsPerFile", BATCHES_PER_ARCHIVE).text(
        output_dir, compression="none", lineSep="\0"
    )
    _rename_part_files(pages.sparkSession, output_dir)


def read_warc(
    spark: SparkSession, path: str, max_loaded_bytes: int = MAX_LOADED_BYTES
) -> DataFrame:
    """Read plain or gzipped archives into one row per logical record, reassembling segments across files.

    The columns are ``record_id``, ``record_type``, ``url``, ``captured_at``, ``page_id``, ``refers_to``,
    ``declared_digest``, ``content_type``, ``payload`` and ``status``. The payload is the body without chunk framing
    for HTTP messages, null for revisits, and the raw block otherwise. Malformed input is not dropped and does not
    raise. Instead, ``status`` is either ``ok`` or the reason the payload is missing:

    - ``damaged_archive``: one row with the file path as its url, emitted after the readable records
    - ``conflicting_segments``: different segments share a number; identical segments are deduplicated
    - ``missing_segments``: a segment number or the final segment is missing
    - ``wrong_length``: the segment lengths do not sum to the declared total
    - ``bad_framing``: the HTTP header or a chunk is malformed

    Only segmented records are shuffled. Duplicate records are preserved.

    Spark loads each file fully into a task's memory, which does not scale to gigabyte-sized crawl archives. Files
    larger than ``max_loaded_bytes`` are streamed through PyArrow's file systems instead, with the same result.
    """
    files = spark.read.format("binaryFile").load(path)
    small_files = files.filter(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    archives = small_files.union(
        files.filter(F.col("length") > max_loaded_bytes).selectExpr("path", "NULL")
    )
    schema = (
        ", ".join(f"{column} string" for column in (*_HEADERS, "status"))
        + ", block binary"
    )
    parsed = map_batches(archives, _parse_archives, schema)
    is_segment = F.expr("number IS NOT NULL OR record_type <=> 'continuation'")
    unsegmented = parsed.filter(~is_segment).select(*_RECORD_HEADERS, "status", "block")
    records = unsegmented.unionByName(_reassemble_segments(parsed.filter(is_segment)))
    schema = (
        ", ".join(f"{column} string" for column in _RECORD_HEADERS)
        + ", payload binary, status string"
    )
    return map_batches(records, _decode_payload_batch, schema).withColumns(
        {
            "page_id": F.col("page_id").try_cast("bigint"),
            "captured_at": F.col("captured_at").try_cast("timestamp"),
        }
    )


def build_catalogue(records: DataFrame) -> DataFrame:
    """List the responses and revisits from :func:`read_warc` with the size and SHA-256 of their full payload.

    A revisit inherits both from the response it references, and its ``refers_to`` is set to that response's page id.
    The status is ``missing_response`` if the response is not found, or ``wrong_digest`` if a declared SHA-256 does
    not match. Unreadable records are also included.
    """
    entries = checkpoint_rows(
        records.filter("record_type IN ('response', 'revisit') OR status != 'ok'")
        .selectExpr(
            "*",
            "bigint(length(payload)) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        )
        .drop("payload", "captured_at", "content_type")
    )
    responses = (
        entries.filter("record_type = 'response' AND status = 'ok'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.expr("min(struct(page_id, payload_bytes, payload_digest)) AS response"))
    )
    is_revisit = F.expr("record_type <=> 'revisit'")
    resolved_revisits = salted_join(
        entries.filter(is_revisit),
        responses,
        ["refers_to"],
        "left",
        salt_by=["record_id"],
    )
    return resolved_revisits.unionByName(
        entries.filter(~is_revisit), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "coalesce(response.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(response.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "response.page_id AS refers_to",
        "url",
        """CASE WHEN status != 'ok' THEN status
            WHEN record_type = 'revisit' AND response IS NULL THEN 'missing_response'
            WHEN declared_digest RLIKE '^sha256:[0-9a-f]{64}$'
                AND substr(declared_digest, 8) != coalesce(response.payload_digest, payload_digest) THEN 'wrong_digest'
            ELSE 'ok' END AS status""",
    )


def _reassemble_segments(segment_records: DataFrame) -> DataFrame:
    """Deduplicate segments, concatenate them in order per origin record, and validate their numbering and length."""
    deduplicated = segment_records.groupBy(
        F.expr("coalesce(origin_id, record_id, sha2(block, 256)) AS origin"),
        F.expr("try_cast(number AS INT) AS number"),
        F.expr("try_cast(total_length AS BIGINT) AS total_length"),
        F.expr(
            f"if(record_type <=> 'continuation', NULL, struct({', '.join(_RECORD_HEADERS)})) AS head"
        ),
        "block",
    ).agg(F.expr("count(*) AS copies"))
    reassembled = deduplicated.groupBy("origin").agg(
        F.expr("max(head) AS head"),
        F.expr("coalesce(max(copies) FILTER (WHERE head IS NOT NULL), 1) AS copies"),
        F.expr("sort_array(collect_list(coalesce(number, 0))) AS numbers"),
        F.expr("max_by(total_length, number) AS total_length"),
        F.expr("listagg(block) WITHIN GROUP (ORDER BY number) AS block"),
    )
    status = """CASE WHEN numbers != array_distinct(numbers) THEN 'conflicting_segments'
        WHEN numbers != sequence(1, size(numbers)) OR head IS NULL OR total_length IS NULL THEN 'missing_segments'
        WHEN length(block) != total_length THEN 'wrong_length'
        ELSE 'ok' END AS status"""
    with_duplicates = reassembled.selectExpr(
        "origin", "head.*", status, "block", "explode(sequence(1, copies)) AS copy"
    )
    return with_duplicates.withColumn("record_id", F.col("origin")).drop(
        "origin", "copy"
    )


def _serialise(
    date: str, segment_bytes: int, chunk_bytes: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Serialise a batch as one gzip member per record, so readers can seek to any record.

    Spark's text writer appends a separator to each value. To keep the gzip stream valid, each batch ends with an
    empty member without its final zero byte, which the separator then supplies.
    """
    gzip_members = []
    for page in batch.to_pylist():
        is_revisit = page["refers_to"] is not None
        headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": date,
            "WARC-Target-URI": quote(
                page["url"] or PLACEHOLDER_URL, safe=string.punctuation
            ),
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "WARC-Refers-To": page["refers_to"],
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "Content-Type": "application/http; msgtype=response",
        }
        block = (
            _HTTP_HEAD
            if is_revisit
            else _HTTP_HEAD + encode_chunked(page["payload"], chunk_bytes)
        )
        gzip_members.extend(
            gzip.compress(record, 1, mtime=0)
            for record in segments(headers, block, segment_bytes)
        )
    yield {"members": [b"".join([*gzip_members, gzip.compress(b"", mtime=0)[:-1]])]}


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    file_system = hadoop_path(output_dir).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )
    for file_status in file_system.listStatus(hadoop_path(output_dir)):
        path = file_status.getPath()
        stem, suffix, _ = path.getName().partition(".txt")
        if suffix and not file_system.rename(
            path, hadoop_path(path.getParent(), f"{stem}.warc.gz")
        ):
            raise OSError(f"Could not rename {path.toString()}.")


def _parse_archives(batch: pa.RecordBatch) -> Iterator[Columns]:
    for path, content in zip(batch["path"].to_pylist(), batch["content"]):
        rows, buffered_bytes = [], 0
        try:
            for headers, block in _iter_archive_records(path, content):
                rows.append((*map(headers.get, _HEADERS.values()), "ok", block))
                buffered_bytes += len(block) + sum(map(len, headers.values()))
                if buffered_bytes >= BATCH_BYTES:
                    yield _rows_to_columns(rows)
                    rows, buffered_bytes = [], 0
        except FormatError:
            rows.append(
                (
                    *map({"warc-target-uri": path}.get, _HEADERS.values()),
                    "damaged_archive",
                    None,
                )
            )
        if rows:
            yield _rows_to_columns(rows)


def _iter_archive_records(
    path: str, content: pa.BinaryScalar
) -> Iterator[tuple[dict[str, str], bytes]]:
    if content.is_valid:
        source = pa.BufferReader(content.as_buffer())
    else:
        file_system, file_path = fs.FileSystem.from_uri(
            re.sub("^s3a:", "s3:", quote(path, safe="/:@"))
        )
        source = file_system.open_input_stream(file_path, compression=None)
    with io.BufferedReader(source, BATCH_BYTES) as archive:
        yield from iter_records(archive)


def _rows_to_columns(rows: list[tuple]) -> Columns:
    return dict(zip((*_HEADERS, "status", "block"), zip(*rows)))


def _decode_payload_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
    columns = (
        batch[name].to_pylist()
        for name in ("status", "record_type", "content_type", "block")
    )
    payloads, statuses = zip(*map(_extract_payload, *columns))
    yield {name: batch[name] for name in _RECORD_HEADERS} | {
        "payload": payloads,
        "status": statuses,
    }


def _extract_payload(
    status: str, record_type: str, content_type: str | None, block: bytes
) -> tuple[bytes | None, str]:
    if status != "ok" or record_type == "revisit":
        return None, status
    try:
        return (
            extract_http_payload(block)
            if (content_type or "").lower().startswith("application/http")
            else block
        ), status
    except FormatError:
        return None, "bad_framing"
