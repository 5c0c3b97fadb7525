"""Tests for WARC archives: round trips, format compatibility with other tools, and random access."""

import hashlib
import io
import random
import re

import pytest
import zstandard
from pyspark import TaskContext

from sqlferry.llm.seekable import SeekableReader, SeekableWriter
from sqlferry.llm.warc import read_archive, read_index, write_archive
from tests.comparing import assert_same_rows
from tests.frames import frame
from tests.llm.corpora import random_prose

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_pages(count):
    rng = random.Random(0)
    return [
        (page_id, f"https://example.org/{page_id}", f"<p>{random_prose(rng, 60)}</p>")
        for page_id in range(count)
    ]


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, any_size):
    # Synthetic pages: one payload mimics a record boundary, and one URL attempts header injection.
    duplicate_html, small_html = "é" * 50, "x" * 99
    rows = [
        (7, "u", duplicate_html),
        (3, "v", duplicate_html),
        (3, "v", duplicate_html),
        (None, "w", duplicate_html),
        (8, "u", small_html),
        (9, "u", small_html),
    ]
    rows += [
        (10, None, None),
        (11, "a b\r\nWARC-Type: revisit", ""),
        (12, "u", "\r\n\r\nWARC/1.1\r\n\0" * 100_000),
    ]
    archive_dir = str(tmp_path / "an archive")
    write_archive(
        frame(PAGE_SCHEMA, *rows).selectExpr("*", "1 AS digest", "2 AS payload"),
        archive_dir,
    )

    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        is_revisit = page_id in (7, None)
        url = {10: "about:invalid", 11: "a%20b%0D%0AWARC-Type:%20revisit"}.get(
            page_id, url
        )
        type_and_reference = ("revisit", 3) if is_revisit else ("response", None)
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (
                page_id,
                url,
                *type_and_reference,
                len(payload),
                digest,
                None if is_revisit else payload,
            )
        )
    records_df = read_archive(spark, archive_dir)
    assert_same_rows(records_df.drop("record_id", "refers_to_record"), expected)
    records_by_page_id = {record.page_id: record for record in records_df.collect()}
    assert records_by_page_id[7].refers_to_record == records_by_page_id[3].record_id


def test_standard_zstd_decoder_yields_valid_warc_records(spark, tmp_path):
    write_archive(
        frame(PAGE_SCHEMA, *make_pages(200)).coalesce(1),
        str(tmp_path),
        frame_bytes=3000,
        bundle_bytes=20_000,
    )
    bundles = list((tmp_path / "bundles").glob("*.warc.zst"))
    record_count = 0
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            remaining = remaining[length + 4 :]
            record_count = record_count + 1
    assert len(bundles) > 1 and record_count == 200


def test_reads_single_record_without_decompressing_other_frames(spark, tmp_path):
    pages = make_pages(50)
    write_archive(
        frame(PAGE_SCHEMA, *pages).coalesce(1), str(tmp_path), frame_bytes=3000
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    # Deliberately corrupt the first frame.
    bundle.write_bytes(bytes(100) + bundle.read_bytes()[100:])
    index_df = read_index(spark, str(tmp_path))
    entry = index_df.filter("frame = 5 AND offset > 0").first()
    (record,) = read_archive(
        spark, str(tmp_path), index_df.filter(index_df.record_id == entry.record_id)
    ).collect()
    assert record.payload.decode() == pages[entry.page_id][2]
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(spark, str(tmp_path)).collect()


def test_reader_rejects_file_without_seek_table():
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes=6)
    assert [writer.add(record) for record in (b"abc", b"defg", b"h")] == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(buffer.getvalue()))
    writer.finish()
    reader = SeekableReader(buffer)
    assert [reader.frame(i) for i in reversed(range(reader.frame_count))] == [
        b"h",
        b"abcdefg",
    ]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone")

    write_archive(
        frame(PAGE_SCHEMA, *make_pages(30))
        .coalesce(2)
        .mapInArrow(fail_once, PAGE_SCHEMA),
        str(tmp_path),
    )
    assert_same_rows(
        read_archive(spark, str(tmp_path)).select("page_id"), zip(range(30))
    )


def test_handles_empty_table(spark, tmp_path):
    write_archive(frame(PAGE_SCHEMA), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).collect() == []
