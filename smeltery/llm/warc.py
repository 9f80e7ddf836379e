"""Read and write web archives in ``.warc.zst`` files.

Each task streams whole files record by record, so memory usage is independent of file size.
"""

from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, row_number, sha2, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from smeltery.llm.rows import iter_rows, row_key, encode_utf8
from smeltery.llm.task_files import create_file, create_output_folder, open_file
from smeltery.llm.warc_format import (
    MAX_RECORD_BYTES,
    encode_record,
    read_archive,
    format_sha1_digest,
    write_archive,
)
from smeltery.operators.joins import left_join, lookup
from smeltery.scratch import scratch_table

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 2**22


def read_records(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read WARC records as rows of ``file``, ``offset``, ``fields`` and ``payload``.

    ``fields`` maps lowercase header names to their values. Frames, mandatory fields, lengths and
    digests are validated. A corrupt or oversized record produces a row with an ``error`` and no
    payload, and reading continues after it. With ``strict``, it fails the job instead.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(path)
    )
    read_partition = partial(_read_files, strict, max_record_bytes)
    return files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return page and payload metadata for each response and revisit from :func:`write_pages`.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (a revisit's original page). Revisits take their payload size from the original
    response, so the size is null if that response is missing.
    """
    captures = records.where(
        "fields['warc-type'] IN ('response', 'revisit')"
    ).selectExpr(
        "bigint(fields['page-id']) AS page_id",
        "bigint(length(payload)) AS size",
        "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
        "fields['warc-type'] AS record_type",
        "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS response_id",
    )
    captures = scratch_table(captures)
    responses = captures.where("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page", "size AS payload_bytes"
    )
    return left_join(captures, lookup(responses, "response_id")).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def write_pages(
    pages: DataFrame, path: str, captured: datetime, min_dedup_bytes: int = 0
) -> int:
    """Archive pages (``page_id``, ``url``, ``html``) in a new folder and return the record count.

    Payloads of at least ``min_dedup_bytes`` are deduplicated: the page with the lowest id (nulls
    last) is stored in full, and the others become revisit records. Every row gets its own record,
    including duplicates. Null HTML is written as an empty payload and a null URL as
    ``about:blank``. ``captured`` is the capture time in UTC.
    """
    folder = create_output_folder(pages.sparkSession, path).path
    rows = pages.select(
        col("page_id").alias("doc_id"), "url", encode_utf8("html").alias("payload")
    )
    rows = rows.select(row_key(rows), "url", "payload")

    dedup_candidates = rows.where(length("payload") >= min_dedup_bytes)
    digests = scratch_table(
        dedup_candidates.select("row_key", sha2("payload", 256).alias("digest"))
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("row_key").alias("original"), F.count("*").alias("n")
    )
    duplicate_digests = lookup(scratch_table(digest_groups.where("n > 1")), "digest")
    original_keys = (
        left_join(digests, duplicate_digests)
        .where("n > 1")
        .select("row_key", "original")
        .distinct()
    )

    copy_number = row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    joined = rows.withColumn("copy", copy_number).join(
        original_keys.hint("merge"), "row_key", "left"
    )
    counts = joined.mapInArrow(partial(_write_file, folder, captured), "records bigint")
    return counts.agg(zeroifnull(F.sum("records"))).first()[0]


def _read_files(
    strict: bool, max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    rows, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            for record in read_archive(file, max_bytes):
                if strict and record.error:
                    raise ValueError(f"{path} at byte {record.offset}: {record.error}")
                rows.append({"file": path, **record._asdict()})
                buffered_bytes += 1024 + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _write_file(
    folder: str, captured: datetime, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Write a partition's pages to one archive. A retried task writes the same file."""
    records = (_encode_page_record(captured, **page) for page in iter_rows(batches))
    if first_record := next(records, None):
        with create_file(
            f"{folder}/part-{TaskContext.get().partitionId():05}.warc.zst"
        ) as file:
            count = write_archive(file, chain([first_record], records))
        yield pa.record_batch({"records": [count]})


def _record_id(row_key: dict, copy_number: int) -> str:
    name = f"{row_key['doc_id']}/{row_key['content']}/{copy_number}"
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, name)}>"


def _encode_page_record(
    captured: datetime,
    row_key: dict,
    url: str,
    payload: bytes,
    copy: int,
    original: dict | None,
) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(row_key, copy),
        "WARC-Date": f"{captured:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Page-ID": row_key["doc_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if original is None or (original, 1) == (row_key, copy):
        return encode_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original, 1),
    }
    return encode_record(fields | revisit_fields, http_headers)
