"""Web archives: WARC files with revisit records and a two-level capture index.

Capture lines (key, file, offset, ...) are sorted by the URL with its host reversed, cut into blocks of bounded size
and compressed.  A sparse directory keeps the first key of each block, so a look-up is a binary search in the
directory, a range read of the blocks in question and one range read for each record.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import read_table, settled, text_slices
from sparkfolio.session import run_folder

#: Payloads below this size are always stored, as a reference to them would save nothing.
LEAST_REVISIT_BYTES = 1000
BLOCK_LINES = 2000
DATE = "2000-01-01T00:00:00Z"
CAPTURE = "url_key string, page_id long, record_type string, file string, offset long, size long"


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that captures of one domain lie together: ``com,example,www)/path?query``."""
    if not url:
        return ")"
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not a URL: kept as it is
        return f"){url}"
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def make_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member holding a response, or a revisit that names the record with the same payload."""
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {DATE}",
            f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {''.join(c for c in url if c >= ' ')}")
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed record."""
    raw = zlib.decompress(member, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(headers["Content-Length"])]
    return headers, body.partition(b"\r\n\r\n")[2]


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the largest page_id with an equal payload of ``LEAST_REVISIT_BYTES`` or more."""
    sized = pages.withColumn("digest", F.sha1(F.coalesce(F.col("html").cast("binary"), F.lit(b""))))
    large = F.octet_length("html") >= LEAST_REVISIT_BYTES
    kept = (sized.where(large).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
            .where("copies > 1").select("digest", "kept"))
    return sized.join(kept, "digest", "left").withColumn(
        "refers_to", F.when(large & (F.col("page_id") != F.col("kept")), F.col("kept"))).drop("kept")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC file for each partition of ``pages`` (page_id, url, html); returns the capture lines.

    A null page is an empty payload.  Each attempt of a task writes its own file, and only files of finished tasks are
    named in the capture lines.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, path = None, 0, ""
        for part in text_slices(batches, "html"):
            if out is None:
                files, root = pa.fs.FileSystem.from_uri(folder)
                files.create_dir(root, recursive=True)
                path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                out = files.open_output_stream(path, compression=None)
            lines = []
            for r in part.to_pylist():
                record = make_record(r["page_id"], r["url"], (r["html"] or "").encode(), r["digest"], r["refers_to"])
                out.write(record)
                lines.append((url_key(r["url"]), r["page_id"], "response" if r["refers_to"] is None else "revisit", path, at, len(record)))
                at += len(record)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*lines)], names=[x.split()[0] for x in CAPTURE.split(", ")])
        if out is not None:
            out.close()

    return settled(mark_revisits(pages).select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str, parts: int) -> DataFrame:
    """Write the capture lines as sorted, compressed blocks; returns the directory (first, last, file, offset, size)."""
    directory = "first string, last string, file string, offset long, size long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path, out, at, held = f"{root}/{uuid.uuid4().hex}.cdx.gz", None, 0, []

        def flush(rows: list[dict]) -> pa.RecordBatch:
            nonlocal out, at
            out = out or files.open_output_stream(path, compression=None)
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            block = packer.compress("".join(json.dumps(r) + "\n" for r in rows).encode()) + packer.flush()
            out.write(block)
            at += len(block)
            return pa.RecordBatch.from_pylist([{"first": rows[0]["url_key"], "last": rows[-1]["url_key"], "file": path, "offset": at - len(block), "size": len(block)}])

        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= BLOCK_LINES:
                yield flush(held[:BLOCK_LINES])
                held = held[BLOCK_LINES:]
        if held:
            yield flush(held)
        if out:
            out.close()

    ordered = captures.repartitionByRange(parts, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return settled(ordered.mapInArrow(write, directory), "directory")


class CaptureIndex:
    """Look-ups in a written index; ``directory`` has a line for every ``BLOCK_LINES`` captures."""

    def __init__(self, directory: DataFrame, folder: str):
        self.files, _ = pa.fs.FileSystem.from_uri(folder)
        self.blocks = sorted(directory.collect(), key=lambda r: (r["first"], r["last"]))

    def _range(self, path: str, offset: int, size: int) -> bytes:
        with self.files.open_input_file(path) as f:
            return f.read_at(size, offset)

    def captures(self, url: str) -> list[dict]:
        """All captures of a URL, with page_id, file and offset."""
        key, found = url_key(url), []
        low = bisect_left(self.blocks, key, key=lambda r: r["last"])
        for r in self.blocks[low:bisect_right(self.blocks, key, key=lambda r: r["first"])]:
            lines = map(json.loads, zlib.decompress(self._range(r["file"], r["offset"], r["size"]), 31).splitlines())
            found += [x for x in lines if x["url_key"] == key]
        return found

    def record(self, capture: dict) -> tuple[dict[str, str], bytes]:
        return parse_record(self._range(capture["file"], capture["offset"], capture["size"]))


def read_archives(directory: DataFrame, folder: str, parts: int) -> DataFrame:
    """Read every record named in the index back and describe it; the digest of a stored payload is computed anew."""
    out = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for r in batch.to_pylist():
                with files.open_input_file(r["file"]) as f:
                    rows = list(map(json.loads, zlib.decompress(f.read_at(r["size"], r["offset"]), 31).splitlines()))
                yield pa.RecordBatch.from_pylist([{k: x[k] for k in ("file", "offset", "size")} for x in rows])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = pa.fs.FileSystem.from_uri(folder)
        path, file = None, None
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if r["file"] != path:
                    path, file = r["file"], files.open_input_file(r["file"])
                head, payload = parse_record(file.read_at(r["size"], r["offset"]))
                revisit = head["WARC-Type"] == "revisit"
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {r['offset']} of {path}")
                rows.append((int(head["WARC-Record-ID"][10:-1]), int(head["X-Payload-Length"]), digest, head["WARC-Type"],
                             int(head["WARC-Refers-To"][10:-1]) if revisit else None))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                                             names=[x.split()[0] for x in out.split(", ")])

    spots = (directory.mapInArrow(lines, "file string, offset long, size long")
             .repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset"))
    return spots.mapInArrow(read, out)


def archive_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, index the captures and describe every record as read back."""
    folder = run_folder(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    directory = write_index(write_archives(pages, f"{folder}/warc"), f"{folder}/index", parts)
    return read_archives(directory, folder, parts)
