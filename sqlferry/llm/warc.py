"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with an index for random access.

An archive is a folder containing ``bundles/*.warc.zst`` and the Parquet table ``index``. Each task attempt writes
bundles under unique names, and Spark commits the index rows of only one attempt. The index is therefore the source of
truth, and orphaned files from lost executors are never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry import jvm
from sqlferry.llm.frames import (
    Batches,
    map_batches,
    iter_rows,
    scratch_tables,
    text_column,
)
from sqlferry.llm.hot_keys import HotKeys
from sqlferry.llm.seekable import SeekableReader, SeekableWriter
from sqlferry.runtime import shuffle_partitions

_INDEX_SCHEMA = "record_id string, page_id bigint, url string, bundle string, frame int, offset bigint, length bigint"
_RECORDS_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, refers_to_record string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ, _INDEX_ROWS_PER_BATCH = 16, 4096


class _Page(NamedTuple):
    record_id: str
    page_id: int | None
    url: str | None
    payload: bytes
    digest: str
    original: dict | None


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new archive on storage that all executors share.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the lowest id becomes a ``response`` and the
    others become ``revisit`` records that refer to it. Null ids sort last and ties are broken by record id; duplicate
    rows produce duplicate records. Null html is treated as empty. A null url is written as ``about:invalid``, and
    invalid URL characters are percent-encoded. Other columns are ignored. Empty input gives an archive with no bundles.
    """
    folder = jvm.qualified_path(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_column("html").cast("binary")
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    record_hash = F.md5(
        F.to_json(F.struct("page_id", "url", "digest", F.lit(folder).alias("archive")))
    )
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    pages = pages.withColumn("record_id", record_id)

    sort_key = F.struct(
        F.col("page_id").isNull().alias("is_last"), "page_id", "record_id", "url"
    )
    groups = pages.filter(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
    groups = groups.agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
    write = partial(
        _write_bundles,
        folder=folder,
        date=date,
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    with scratch_tables() as save:
        duplicates = save(groups.filter("copies > 1"))
        records = HotKeys.of(duplicates, "digest", "copies").join(
            pages, duplicates, "record_id", "left"
        )
        map_batches(records.select(*_Page._fields), _INDEX_SCHEMA, write).write.parquet(
            f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: each record's id, page id, URL, bundle and frame, and its offset and length within that frame."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Parse all records in an archive, or only those in ``entries``, a subset of the rows from :func:`read_index`.

    Only the frames containing those records are read. ``payload_bytes`` and ``payload_digest`` describe the full
    payload; for a response, they are computed from its bytes and the digest must match the header. A revisit has a null
    ``payload``, with the response's record id in ``refers_to_record`` and its page id in ``refers_to``.
    """
    entries = read_index(spark, folder) if entries is None else entries
    locations = entries.select("bundle", "frame", "offset", "length")
    # Index rows are tiny compared with their records, so set the partition count to stop AQE from coalescing by size.
    locations = locations.repartition(
        shuffle_partitions(spark), "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    read = partial(_read_records, folder=jvm.qualified_path(spark, folder))
    return map_batches(
        locations.sortWithinPartitions("bundle", "frame", "offset"),
        _RECORDS_SCHEMA,
        read,
    )


def _resolve_bundle_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve an archive's Hadoop URI to an Arrow file system and the path of its bundle folder."""
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"{rest}/bundles"
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}/bundles"
    )


def _write_bundles(
    batches: Batches, folder: str, date: str, frame_bytes: int, bundle_bytes: int
) -> Iterator[list]:
    filesystem, path = _resolve_bundle_folder(folder)
    pages = (_Page(*row) for row in iter_rows(batches))
    for first_page in pages:
        filesystem.create_dir(path)
        name, entries = f"{uuid.uuid4().hex}.warc.zst", []
        with filesystem.open_output_stream(f"{path}/{name}", compression=None) as file:
            writer = SeekableWriter(file, frame_bytes)
            for page in chain([first_page], pages):
                if len(entries) == _INDEX_ROWS_PER_BATCH:
                    yield list(zip(*entries))
                    entries = []
                record = _format_record(page, date)
                entries.append(
                    (
                        page.record_id,
                        page.page_id,
                        page.url,
                        name,
                        *writer.add(record),
                        len(record),
                    )
                )
                if file.tell() >= bundle_bytes:
                    break
            writer.finish()
        yield list(zip(*entries))


def _read_records(batches: Batches, folder: str) -> Iterator[list]:
    filesystem, path = _resolve_bundle_folder(folder)
    for bundle, bundle_rows in groupby(iter_rows(batches), itemgetter(0)):
        with filesystem.open_input_file(f"{path}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_rows in groupby(bundle_rows, itemgetter(1)):
                frame = reader.frame(frame_index)
                yield list(
                    zip(
                        *(
                            _parse_record(frame[offset : offset + length])
                            for _, _, offset, length in frame_rows
                        )
                    )
                )


def _format_headers(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _target_uri(url: str | None) -> str:
    return quote(url or "about:invalid", safe="%:/?#[]@!$&'()*+,;=")


def _format_record(page: _Page, date: str) -> bytes:
    is_revisit = (
        page.original is not None and page.original["record_id"] != page.record_id
    )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page.payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else page.payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page.record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page.url),
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{page.original['record_id']}>",
            "WARC-Refers-To-Target-URI": _target_uri(page.original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page.original["page_id"],
        }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    fields, body = _parse_headers(record)
    http_fields, payload = _parse_headers(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        fields["WARC-Record-ID"].strip("<>"),
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields.get("WARC-Refers-To", "").strip("<>") or None,
        refers_to,
        len(payload) if is_response else int(http_fields["Content-Length"]),
        digest,
        payload if is_response else None,
    )
