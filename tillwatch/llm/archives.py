"""Web archives in ZIP packages: written by partition, read by byte ranges.

A package is a ZIP file with stored (uncompressed) members: WARC files whose records
are gzip members of their own, and indexes with a line per record. A reader parses the
ZIP's central directory, with its ZIP64 fields, to find where the archives lie, learns
from the indexes where records begin, and fetches byte ranges of whole records. No
member is extracted, and one package can be read by many tasks. Packages by other tools
are read alike: any names of archives, several of them, and plain or gzipped indexes
whose lines end in a JSON object with the record's filename and offset.

Pages with equal content are stored once. The others are revisit records, which
name the first one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import json
import os
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.sinks import work_folder

_ARCHIVE, _INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
_ARCHIVE_ENDING, _INDEX_FOLDER = ".warc.gz", "indexes/"
_PIECE = 1 << 16  # bytes read at a time
_ROWS_BYTES = 1 << 23  # bytes of pages handed to Spark at a time
_PAGE_COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]
_RECORD = "urn:page:"
_WHEN = "1970-01-01T00:00:00Z"


def _record(page_id, url: str | None, payload: bytes, refers_to) -> bytes:
    """One WARC record with the HTTP response of a page; a revisit leaves the payload out."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    target = "".join(c for c in url or "" if c > " ")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_RECORD}{'' if page_id is None else page_id}>",
        f"WARC-Date: {_WHEN}",
        f"WARC-Target-URI: {target or 'about:blank'}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if revisit:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <{_RECORD}{refers_to}>")
    block = http if revisit else http + payload
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (both with names in lower case) and payload of one record."""

    def headers(block: bytes) -> dict[str, str]:
        pairs = (line.partition(":") for line in block.decode(errors="replace").split("\r\n")[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def _written(folder: str, package_bytes: int):
    """Pages (page_id, url, html, refers_to) to packages in ``folder``; returns their paths and sizes.

    A package gets a name of its own on every attempt, so a task that runs again
    leaves at most an unlisted file.
    """

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[bytes]:
        for frame in frames:
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                yield gzip.compress(_record(row.page_id, row.url, (row.html or "").encode(), row.refers_to), 1, mtime=0)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        waiting = records(frames)
        for first in waiting:
            name, index, size = f"{path}/{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as zipped:
                with zipped.open(_ARCHIVE, "w", force_zip64=True) as member:
                    for data in itertools.chain([first], waiting):
                        index.append(json.dumps({"filename": os.path.basename(_ARCHIVE), "offset": size, "length": len(data)}))
                        member.write(data)
                        size += len(data)
                        if size >= package_bytes:
                            break
                zipped.writestr(_INDEX, "\n".join(index))
            yield pd.DataFrame({"package": [name], "bytes": [size]})

    return run


def _member_start(source, info: zipfile.ZipInfo) -> int:
    """Where a stored member's bytes begin: after its local header, whose name and extra fields vary in length."""
    source.seek(info.header_offset)
    header = source.read(30)
    return info.header_offset + 30 + int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little")


def _range_starts(zipped: zipfile.ZipFile, archives: dict[str, zipfile.ZipInfo], range_bytes: int) -> dict[str, list[int]]:
    """Beginnings of records in each archive, about ``range_bytes`` apart, from all indexes of a package."""
    starts = {name: {0: 0} for name in archives}
    for info in zipped.infolist():
        if not info.filename.startswith(_INDEX_FOLDER) or info.is_dir():
            continue
        with zipped.open(info) as member, gzip.open(member) if info.filename.endswith(".gz") else member as lines:
            for line in lines:
                entry = json.loads(line[line.index(b"{") :]) if b"{" in line else {}
                found = starts.get(os.path.basename(entry.get("filename", "")))
                if found is not None:
                    offset = int(entry["offset"])
                    slot = offset // range_bytes
                    found[slot] = min(found.get(slot, offset), offset)
    return {name: sorted(found.values()) for name, found in starts.items()}


def _ranges(folder: str, range_bytes: int):
    """Packages to byte ranges of whole records, which together cover every archive."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name in frame["package"]:
                rows: list[tuple] = []
                with store.open_input_file(name) as source, zipfile.ZipFile(source) as zipped:
                    archives = {os.path.basename(i.filename): i for i in zipped.infolist() if i.filename.endswith(_ARCHIVE_ENDING)}
                    for archive, starts in _range_starts(zipped, archives, range_bytes).items():
                        info = archives[archive]
                        if info.compress_type != zipfile.ZIP_STORED:
                            raise ValueError(f"{info.filename} in {name} is compressed again, so it has no byte ranges")
                        begin = _member_start(source, info)
                        ends = [*starts[1:], info.file_size]
                        rows += [(name, begin + start, end - start) for start, end in zip(starts, ends) if end > start]
                yield pd.DataFrame(rows, columns=["package", "start", "bytes"])

    return run


def _digest_matches(payload: bytes, digest: str) -> bool:
    """Whether ``digest``, an algorithm and a value in hexadecimal or base 32, is that of ``payload``."""
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() not in hashlib.algorithms_guaranteed:
        return True
    found = hashlib.new(algorithm.lower(), payload).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _read(folder: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for part in frame.itertuples(index=False):
                rows, size = [], 0
                with store.open_input_file(part.package) as source:
                    for record in _gzip_members(source, part.start, part.bytes):
                        warc, http, payload = parse_record(record)
                        if warc["warc-type"] not in ("response", "revisit"):
                            continue
                        rows.append(_page(warc, http, payload, part.package))
                        size += len(payload)
                        if size >= _ROWS_BYTES:
                            yield pd.DataFrame(rows, columns=_PAGE_COLUMNS)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=_PAGE_COLUMNS)

    return run


def _page(warc: dict[str, str], http: dict[str, str], payload: bytes, package: str) -> tuple:
    """A response or revisit record as a row with ``_PAGE_COLUMNS``."""
    revisit = warc["warc-type"] == "revisit"
    digest = warc.get("warc-payload-digest", "")
    if not revisit and not _digest_matches(payload, digest):
        raise ValueError(f"damaged record {warc['warc-record-id']} in {package}")
    size = http.get("content-length") if revisit else len(payload)
    digest = digest.removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest()
    ids = [warc.get(k, "").strip("<>").removeprefix(_RECORD) or None for k in ("warc-record-id", "warc-refers-to")]
    html = None if revisit else payload.decode(errors="replace")
    return ids[0], None if size is None else int(size), digest or None, warc["warc-type"], ids[1], warc.get("warc-target-uri"), html


def _gzip_members(source, start: int, length: int) -> Iterator[bytes]:
    """Unpack the gzip members of a byte range one after the other, reading a piece at a time."""
    end, rest = start + length, b""
    member, parts = zlib.decompressobj(31), []
    while start < end or rest:
        if not rest:
            rest = source.read_at(min(_PIECE, end - start), start)
            start += len(rest)
            if not rest:
                break
        parts.append(member.decompress(rest))
        rest = member.unused_data
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("an archive ends inside a record")


def with_first_copies(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add refers_to: the smallest page_id with the same html, for the other pages that have it.

    Pages of fewer than ``min_bytes`` bytes refer to none. A NULL html is empty.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("_digest", F.sha2(html, 256))
    large = F.octet_length(html) >= min_bytes
    repeated = (
        pages.where(large).groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    )
    other = F.coalesce(F.col("page_id") != F.col("_first"), F.col("_first").isNotNull())
    return pages.join(repeated, "_digest", "left").withColumn("refers_to", F.when(other, F.col("_first"))).drop("_digest", "_first", "_n")


def write_packages(pages: DataFrame, folder: str, package_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) as packages in ``folder``; return their paths and sizes.

    ``folder`` is a URI that all executors reach (file, hdfs, s3 or gs).
    """
    columns = pages.select(F.col("page_id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    return columns.mapInPandas(_written(folder, package_bytes), "package string, bytes bigint").checkpoint()


def read_packages(packages: DataFrame, folder: str, range_bytes: int = 1 << 20) -> DataFrame:
    """Every response and revisit of ``packages``: page_id, payload_bytes, payload_digest, record_type, refers_to, url, html.

    ``packages`` holds each package's path in the file system of ``folder`` (package) and
    its size (bytes). page_id and refers_to are the text of record ids. Payloads are
    checked against their digests, in whichever algorithm, and payload_digest is their
    SHA-256; for a revisit, which has no html of its own, it is what the record says.
    Bytes that aren't UTF-8 are replaced in html. Records of other types are left out.
    An archive without an index is read by one task, a piece at a time.
    """
    ranges = packages.mapInPandas(_ranges(folder, range_bytes), "package string, start bigint, bytes bigint")
    # The rows are small and what they stand for is not: the number of tasks follows the archives' size.
    total = packages.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, total // (16 * range_bytes))
    return ranges.repartition(tasks, "package", "start").mapInPandas(
        _read(folder),
        "page_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, url string, html string",
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder and return what the archives hold of each page.

    Rows: page_id, payload_bytes, payload_digest, record_type and refers_to. NULL
    html is an empty page, a NULL page_id stays NULL, and rows that repeat the
    smallest page_id of equal pages are all responses. An empty table gives an
    empty result.
    """
    folder = work_folder(pages.sparkSession, "archives")
    packages = write_packages(with_first_copies(pages.select("page_id", "url", "html")), folder)
    id_type = pages.schema["page_id"].dataType
    return read_packages(packages, folder).select(
        F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(id_type)
    )
