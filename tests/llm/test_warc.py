"""Tests for WARC format compliance and page round trips. All pages are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from scholarweave.llm import queries
from scholarweave.llm.warc import read_pages, read_warc, write_warc
from tests.comparing import sorted_column, sorted_rows
from tests.llm import brute_force, corpora

SCHEMA = "page_id bigint, url string, html string"
LONG_ENOUGH, TOO_SHORT = "é" * 50, "x" * 99


def _expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return rows


def _record_rows(records_df) -> list[tuple]:
    payload_columns = "payload_bytes", "payload_digest"
    return sorted_rows(
        records_df, "page_id", *payload_columns, "record_type", "refers_to"
    )


def _frames(path: Path) -> list[tuple[bytes, bytes]]:
    """Return each record's compressed frame and decompressed content, using only the Zstandard library."""
    data, frames = path.read_bytes(), []
    magic, size = struct.unpack_from("<II", data)
    assert (magic, data[8:12]) == (0x184D2A5D, b"\x37\xa4\x30\xec")
    dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + size])
    data = data[8 + size :]
    while data:
        frame_params = zstandard.get_frame_parameters(data)
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        content = decompressor.decompress(data)
        assert (frame_params.dict_id, frame_params.content_size) == (
            dictionary.dict_id(),
            len(content),
        )
        assert frame_params.has_checksum
        frames.append((data[: len(data) - len(decompressor.unused_data)], content))
        data = decompressor.unused_data
    return frames


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(13)
    texts = [
        LONG_ENOUGH,
        *corpora.EDGE_CASE_TEXTS * 2,
        TOO_SHORT,
        TOO_SHORT,
        *[LONG_ENOUGH] * 30,
    ]
    texts += [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        corpora.random_text(rng, 900_000),
    ]
    texts += [corpora.random_text(rng, 200) for _ in range(40)]
    return [(n, f"http://site.example/é{n}", text) for n, text in enumerate(texts)]


@pytest.mark.parametrize("fixtures", [[], ["tight_limits"]], ids=["plain", "hot"])
def test_write_read_round_trip(request, spark, pages, tmp_path, fixtures):
    list(map(request.getfixturevalue, fixtures))
    edge_cases = [
        pages[5],
        (6, "http://lesser.example", ""),
        (None, "http://no-id.example", LONG_ENOUGH),
    ]
    pages_df = spark.createDataFrame([*pages[::-1], *edge_cases], SCHEMA).selectExpr(
        "*", "1 AS payload"
    )
    write_warc(
        corpora.with_colliding_columns(pages_df), str(tmp_path), file_bytes=5_000
    )
    assert _record_rows(read_warc(spark, str(tmp_path))) == _expected_records(pages)
    expected = [(page_id, url, html or "") for page_id, url, html in pages]
    assert sorted_rows(read_pages(spark, str(tmp_path))) == expected
    page_ids_df = spark.createDataFrame(
        [(40,), (40,), (3,), (None,), (-9,)], "page_id long"
    )
    assert sorted_rows(read_pages(spark, str(tmp_path), page_ids_df)) == [
        expected[3],
        expected[40],
    ]
    record_counts = [len(_frames(path)) for path in tmp_path.glob("*.warc.zst")]
    assert sum(record_counts) == len(pages) > len(record_counts) > 4


def test_records_conform_to_warc_spec(spark, tmp_path):
    rows = [
        (-1, None, LONG_ENOUGH),
        (2**62, "http://a.example/ x\r\nPage-ID: 7", LONG_ENOUGH),
    ]
    warc_date = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    write_warc(
        spark.createDataFrame(rows, SCHEMA).coalesce(1), str(tmp_path), warc_date
    )
    records = {}
    for _, content in (
        frame for path in tmp_path.glob("*.warc.zst") for frame in _frames(path)
    ):
        warc_header, block = re.fullmatch(
            rb"(?s)WARC/1.1\r\n(.*?)\r\n\r\n(.*)\r\n\r\n", content
        ).groups()
        fields = dict(
            line.split(": ", 1) for line in warc_header.decode().split("\r\n")
        )
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        records[fields["WARC-Type"]] = fields, block
    (response, response_block), (revisit, http_headers) = (
        records["response"],
        records["revisit"],
    )
    assert response_block == http_headers + LONG_ENOUGH.encode()
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "about:blank"
    )
    assert revisit["WARC-Target-URI"] == "http://a.example/%20x%0D%0APage-ID:%207"
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]


def test_corruption_is_detected_and_isolated_to_one_record(spark, pages, tmp_path):
    write_warc(spark.createDataFrame(pages[-9:], SCHEMA).coalesce(1), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.zst")
    data, (last_frame, content) = path.read_bytes(), _frames(path)[-1]
    corrupt_page_id = int(re.search(rb"Page-ID: (\d+)", content)[1])
    intact_df = spark.createDataFrame(
        [page for page in pages[-9:] if page[0] != corrupt_page_id], SCHEMA
    )
    # Deliberately corrupt the file in two ways: change one byte, or drop the last record.
    for corrupt_data in (
        data[:-20] + bytes([data[-20] ^ 1]) + data[-19:],
        data[: -len(last_frame)],
    ):
        path.write_bytes(corrupt_data)
        assert (
            len(sorted_column(read_warc(spark, str(tmp_path), intact_df), "payload"))
            == 8
        )
        with pytest.raises(PythonException, match="DamagedFile"):
            read_warc(spark, str(tmp_path)).collect()


def test_ignores_orphan_files_from_failed_tasks(spark, pages, tmp_path):
    write_warc(spark.createDataFrame(pages[-3:], SCHEMA), str(tmp_path))
    (tmp_path / "pages-lost.warc.zst").write_bytes(
        next(tmp_path.glob("*.zst")).read_bytes()[:-5]
    )
    assert _record_rows(read_warc(spark, str(tmp_path))) == _expected_records(
        pages[-3:]
    )


def test_empty_input_round_trip(spark, tmp_path):
    write_warc(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert read_pages(spark, str(tmp_path)).collect() == []


def test_sample_corpus_matches_reference_and_dictionary_reduces_size(
    spark, larger_sample_dir, tmp_path
):
    pages = [
        tuple(row.values()) for row in brute_force.read_rows(larger_sample_dir, "pages")
    ]
    records_df = queries.archived_pages(spark, larger_sample_dir, str(tmp_path))
    assert sorted_rows(records_df) == _expected_records(pages)
    paths = list(tmp_path.glob("*.warc.zst"))
    size_without_dict = sum(
        len(zstandard.compress(content))
        for path in paths
        for _, content in _frames(path)
    )
    assert sum(path.stat().st_size for path in paths) < 0.9 * size_without_dict
