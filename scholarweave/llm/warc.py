"""Store web pages in dictionary-compressed WARC files with deduplicated payloads.

Pages are compared by digest, so duplicate detection does not shuffle HTML. Executors then write the
files, each with a dictionary trained on its first records. A Parquet index stores the location of
every record. Each task attempt uses unique file names and Spark commits the index, so readers
never see orphaned files from a lost executor.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scholarweave.llm.corpus import (
    resolve_file_system,
    deduplicate_by_key,
    staged_work,
    text_or_empty,
)
from scholarweave.llm.seekable import DamagedFile
from scholarweave.llm.warc_format import (
    ArchiveReader,
    ArchiveWriter,
    Record,
    train_dictionary,
)
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured
from scholarweave.sources import files

# Approximate size of the record sample used to train each file's dictionary.
TRAINING_BYTES = 4 * 2**20

_BATCH_BYTES = 4 * 2**20
_INDEX_SCHEMA = (
    "page_id bigint, file string, offset bigint, length bigint, refers_to bigint"
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def _make_record_id(page_id: int, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest} {date}').urn}>"


def _encode_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = hashlib.sha256(payload).hexdigest()
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original["page_id"], digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            "Refers-To-Page-ID": original["page_id"],
        }
    return Record(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    ).encode()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def _take_bytes(
    items: Iterator[tuple[dict, bytes]], byte_budget: int
) -> list[tuple[dict, bytes]]:
    """Consume and return items until their total size reaches ``byte_budget``."""
    chunk = []
    while byte_budget > 0 and (item := next(items, None)):
        chunk.append(item)
        byte_budget -= len(item[1])
    return chunk


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    records = ((page, _encode_record(page, date)) for page in _rows(batches))
    while training_records := _take_bytes(records, min(TRAINING_BYTES, file_bytes)):
        file_name, entries = f"pages-{uuid.uuid4().hex}.warc.zst", []
        dictionary = train_dictionary([record for _, record in training_records], level)
        with fs.open_output_stream(f"{path}/{file_name}", None, _BATCH_BYTES) as stream:
            writer = ArchiveWriter(stream, dictionary, level)
            for page, record in chain(training_records, records):
                refers_to = page["original"] and page["original"]["page_id"]
                entries.append((page["page_id"], *writer.add(record), refers_to))
                if writer.size >= file_bytes and len(entries) >= len(training_records):
                    break
        page_ids, *other_columns = (
            pa.array(column, pa.int64()) for column in zip(*entries, strict=True)
        )
        columns = [page_ids, pa.repeat(file_name, len(page_ids)), *other_columns]
        yield pa.record_batch(
            columns, ["page_id", "file", "offset", "length", "refers_to"]
        )


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, original)`` for pages whose payload duplicates one with a smaller id."""
    large_pages = pages.where(length("payload") >= min_bytes)
    digests = large_pages.select(
        "page_id", "url", unhex(sha2("payload", 256)).alias("digest")
    )
    digests, n_pages = materialize_measured(digests)
    digest_groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("page_id"), count("*")
    )
    digest_groups = digest_groups.toDF("digest", "page_id", "copies").where(
        col("copies") > 1
    )
    originals = digest_groups.join(digests.drop("digest"), "page_id")
    original = struct("page_id", "url").alias("original")
    originals = materialize(originals.select("digest", original))
    duplicates = salted_join(digests.drop("url"), originals, ["digest"], n_pages)
    return materialize(duplicates.where("page_id != original.page_id").drop("digest"))


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 128 * 2**20,
    level: int = 3,
) -> None:
    """Write a DataFrame with ``page_id``, ``url`` and ``html`` as one WARC record per page.

    The payload is the full HTML in UTF-8. Among pages sharing a payload of at least
    ``min_revisit_bytes``, the one with the smallest id is a response record and the rest are revisit
    records that refer to it. All other pages are responses. Records are dated ``captured_at``, which
    defaults to now. ``location`` must be accessible to all executors and must not already contain
    an archive.

    Null HTML becomes an empty payload. A null or empty URL becomes ``about:blank``, and spaces and
    control characters in a URL are percent-encoded. Rows with a null id are dropped, and duplicate
    ids are deduplicated by keeping the HTML that sorts last. Other columns are ignored. Empty input
    produces an empty index.
    """
    spark = pages.sparkSession
    write_partition = partial(
        _write_files,
        folder=files.as_uri(spark, location),
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        file_bytes=file_bytes,
        level=level,
    )
    page_struct = struct(
        text_or_empty("html").cast("binary").alias("payload"),
        col("url").cast("string").alias("url"),
    )
    with staged_work(spark):
        pages = deduplicate_by_key(
            pages.select("page_id", page_struct.alias("page")), "page_id", "page"
        )
        pages = pages.select("page_id", "page.*")
        with_originals = pages.join(
            _find_duplicate_payloads(pages, min_revisit_bytes), "page_id", "left"
        )
        with_originals.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{location}/index"
        )


def _record_to_row(record: Record) -> tuple[dict, bytes]:
    fields, (http_header, _, payload) = record.fields, record.block.partition(
        b"\r\n\r\n"
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise DamagedFile(
            f"the payload of page {fields['Page-ID']} does not match its digest"
        )
    row = {
        "page_id": int(fields["Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if is_response else int(fields["Refers-To-Page-ID"]),
        "payload_bytes": (
            len(payload) if is_response else int(http_header.rpartition(b" ")[2])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }
    return row, record.block


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(folder)
    for entry in _rows(batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            records = reader = ArchiveReader(file)
            if "places" in entry:
                records = chain.from_iterable(
                    reader.at(**byte_range) for byte_range in entry["places"]
                )
            parsed_records, n_remaining = map(_record_to_row, records), entry["count"]
            while chunk := _take_bytes(parsed_records, _BATCH_BYTES):
                n_remaining -= len(chunk)
                yield pa.RecordBatch.from_pylist(
                    [row for row, _ in chunk], _RECORD_SCHEMA
                )
        if n_remaining:
            raise DamagedFile(f"{entry['file']} lacks {n_remaining} of its records")


def _read_index(
    spark: SparkSession, location: str, requested_ids: DataFrame | None
) -> DataFrame:
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{location}/index")
    return (
        index
        if requested_ids is None
        else index.join(requested_ids.select("page_id"), "page_id", "semi")
    )


def read_warc(
    spark: SparkSession, location: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all records in an archive, or only those whose ``page_id`` is in ``requested_ids``.

    The columns are ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload)``. A revisit has the size and SHA-256 of the full payload, but a null payload.
    Only the frames of requested records are read; unknown, null and duplicate ids add no rows. A
    corrupt or missing record fails the job.
    """
    aggregations = [count("*").alias("count")]
    if requested_ids is not None:
        aggregations.append(
            sort_array(collect_list(struct("offset", "length"))).alias("places")
        )
    by_file = (
        _read_index(spark, location, requested_ids).groupBy("file").agg(*aggregations)
    )
    by_file, n_files = materialize_measured(by_file)
    read_partition = partial(_read_files, folder=files.as_uri(spark, location))
    return by_file.repartition(max(1, n_files)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(
    spark: SparkSession, location: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``(page_id, url, html)`` for all pages, or only ``requested_ids``, resolving revisits."""
    index = _read_index(spark, location, requested_ids)
    original_ids = index.select(col("refers_to").alias("page_id")).dropna().distinct()
    original_payloads = read_warc(spark, location, original_ids).select(
        "page_id", "payload"
    )
    revisits = read_warc(spark, location, index.dropna()).select(
        "page_id", "url", "refers_to"
    )
    original_payloads = original_payloads.withColumnRenamed("page_id", "refers_to")
    resolved_revisits = salted_join(
        revisits, original_payloads, ["refers_to"], index.count()
    )
    responses = read_warc(spark, location, requested_ids).where(
        col("record_type") == "response"
    )
    page_columns = ["page_id", "url", col("payload").cast("string").alias("html")]
    return responses.select(*page_columns).union(
        resolved_revisits.select(*page_columns)
    )
