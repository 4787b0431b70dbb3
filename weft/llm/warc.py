"""Web archives with a two-level capture index.

Pages are written as WARC 1.1 records, each a gzip member of its own, so one
record can be read without the rest of its file.  A page whose content was
already captured becomes a short revisit record that points there.

The index lists captures by the reversed host name of their URL, so that a
site and its subdomains stand together.  The sorted list is cut into
compressed blocks; a sparse directory holds the first and last key of each.
A look-up searches the directory by bisection, reads the few blocks that can
hold its key, and then only the stretches of the archives that hold records
it asked for.

Files are written by tasks straight to the given folder, under a new name in
every attempt.  The saved list of captures names those of the attempts that
counted; files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.storage import Scratch

FILE_BYTES = 1 << 30
#: Captures in a block of the index, unless that makes too many blocks.
BLOCK_CAPTURES, MOST_BLOCKS = 512, 32_768
#: Records this near to each other are read in one go, up to so much of it.
_GAP, _STRETCH = 64 << 10, 4 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = folder.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/") if colon else folder
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


class _Writer:
    """Appends byte strings to new files of a folder and says where they are."""

    def __init__(self, folder: str, name: str, ending: str):
        self.store, self.folder = _store(folder)
        self.name, self.ending, self.file, self.stream, self.at = name, ending, None, None, 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.stream is None or self.at >= FILE_BYTES:
            self.close()
            self.store.create_dir(self.folder, recursive=True)
            self.file, self.at = f"{self.name}-{uuid.uuid4().hex}{self.ending}", 0
            self.stream = self.store.open_output_stream(f"{self.folder}/{self.file}", compression=None)
        self.stream.write(data)
        self.at += len(data)
        return self.file, self.at - len(data), len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


def capture_key(url: Column) -> Column:
    """``com,example,blog)/path?query`` for ``https://blog.example.com/path?query#part``.

    A null URL has the empty key; one without ``://`` has no host.  Keys over
    256 bytes keep their first 40 characters and a digest of the whole, so
    the directory's size is bounded."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), "#[\\s\\S]*$", "")
    host = F.lower(F.regexp_extract(rest, "^[^:/?]*://([^/?]*)", 1))
    path = F.regexp_replace(rest, "^[^:/?]*://[^/?]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), path)
    return F.when(rest == "", "").when(F.octet_length(key) <= 256, key).otherwise(
        F.concat(F.substring(key, 1, 40), F.lit("#"), F.sha2(key, 256)))


def _record(page: dict, date: str) -> bytes:
    payload, first = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:capture:{quote(page['id'] or '', safe='')}>", f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub("[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", page["url"] or ""),
        f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http; msgtype=response",
    ]
    if first is not None:
        head += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:capture:{quote(first, safe='')}>"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return b"".join(["\r\n".join(head).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"])


def write_archives(pages: DataFrame, scratch: Scratch, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   revisit_from: int = 100, captured: dt.datetime | None = None) -> DataFrame:
    """Write each page as a record and return the saved list of captures:
    ``(key, id, file, offset, length)``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, those
    with the smallest id are responses and the others revisit them.  Null
    payloads are empty.  A null id counts as larger than all others; rows that
    share an id get records with equal names.  One record must fit into
    memory a few times over.
    """
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = scratch.path("archives")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    # Saved, so that a join too large to broadcast moves both sides and can split a very common page.
    firsts = scratch.save(rows.filter(F.octet_length("payload") >= revisit_from).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated-payloads")
    marked = rows.join(firsts, F.col("digest") == F.col("_digest"), "left").select(
        capture_key(F.col("url")).alias("key"), F.col("id").cast("string"), "url", "payload", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")).alias("refers_to"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _Writer(folder, "pages", ".warc.gz")
        for batch in batches:
            places = []
            for i in range(batch.num_rows):
                page = {name: batch.column(name)[i].as_py() for name in ("id", "url", "payload", "digest", "refers_to")}
                packer = zlib.compressobj(6, wbits=31)
                places.append(writer.add(packer.compress(_record(page, date)) + packer.flush()))
            if places:
                yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("id"), *map(pa.array, zip(*places))],
                                                 ["key", "id", "file", "offset", "length"])
        writer.close()

    return scratch.save(marked.mapInArrow(run, "key string, id string, file string, offset long, length long"), "captures")


@dataclass
class CaptureIndex:
    """The sparse directory, sorted, of blocks in the files of ``folder``."""

    folder: str
    first: list[str]
    last: list[str]
    block: list[tuple[str, int, int]]

    def blocks_with(self, key: bytes) -> range:
        """The blocks that can hold ``key``: several if very many captures share it."""
        return range(bisect_left(self.last, key), bisect_right(self.first, key))


def build_index(captures: DataFrame, scratch: Scratch) -> CaptureIndex:
    """Sort captures by key into blocks and return their directory.  It has at
    most ``MOST_BLOCKS`` entries and one for each task, of under a kilobyte."""
    folder, size = scratch.path("index"), max(BLOCK_CAPTURES, -(-captures.count() // MOST_BLOCKS))
    order = ["key", "id", "file", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, waiting, rows = _Writer(folder, "captures", ".arrows"), [], 0

        def flush(count: int) -> pa.RecordBatch:
            nonlocal waiting, rows
            table = pa.Table.from_batches(waiting)
            block, rest = table.slice(0, count).combine_chunks(), table.slice(count)
            waiting, rows = rest.to_batches(), len(rest)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(block)
            place = writer.add(sink.getvalue().to_pybytes())
            return pa.RecordBatch.from_pylist([{
                "first": block["key"][0].as_py(), "last": block["key"][-1].as_py(), "file": place[0], "offset": place[1], "length": place[2],
            }])

        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            while rows >= size:
                yield flush(size)
        if rows:
            yield flush(rows)
        writer.close()

    in_order = captures.select("key", "id", "file", "offset", "length").repartitionByRange(*order).sortWithinPartitions(*order)
    directory = scratch.save(in_order.mapInArrow(run, "first string, last string, file string, offset long, length long"), "directory")
    rows = sorted((r["first"].encode(), r["last"].encode(), (r["file"], r["offset"], r["length"])) for r in directory.collect())
    return CaptureIndex(folder, *([r[i] for r in rows] for i in range(3)))


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with equal values."""
    values, start = batch.column(column).to_pylist(), 0
    for end in range(1, len(values) + 1):
        if end == len(values) or values[end] != values[start]:
            yield batch.slice(start, end - start)
            start = end


def find_captures(urls: DataFrame, index: CaptureIndex, url_col: str = "url") -> DataFrame:
    """All captures of the given URLs, each once: ``(key, id, file, offset,
    length)``.  URLs that were never captured have none."""
    shared = urls.sparkSession.sparkContext.broadcast(index)
    wanted = urls.select(capture_key(F.col(url_col)).alias("key")).distinct()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key in batch.column(0).to_pylist():
                blocks = shared.value.blocks_with(key.encode())
                if len(blocks):
                    yield pa.RecordBatch.from_pydict({"block": list(blocks), "key": [key] * len(blocks)})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(shared.value.folder)
        for batch in batches:
            for own in _runs(batch, "block"):
                file, offset, length = shared.value.block[own.column(0)[0].as_py()]
                with store.open_input_file(f"{folder}/{file}") as source:
                    block = pa.ipc.open_stream(source.read_at(length, offset)).read_all()
                yield from block.filter(pc.is_in(block["key"], own.column(1))).to_batches()

    # Rows of one block together, so that it is read once; a key of very many captures is spread by its blocks.
    return wanted.mapInArrow(search, "block long, key string").repartition("block").sortWithinPartitions("block").mapInArrow(
        read, "key string, id string, file string, offset long, length long")


def _parse(data: bytes) -> dict:
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    name = lambda field: unquote(fields[field][len("<urn:capture:"):-1]) if field in fields else None
    return {"id": name("WARC-Record-ID") or None, "url": fields["WARC-Target-URI"] or None, "record_type": kind, "payload_bytes": size,
            "payload_digest": digest, "refers_to": name("WARC-Refers-To"), "payload": payload if kind == "response" else None}


def read_records(captures: DataFrame, scratch: Scratch) -> DataFrame:
    """The records of some captures: ``(id, url, record_type, payload_bytes,
    payload_digest, refers_to, payload)``.

    Size and digest are those of the whole payload, which a revisit record
    itself doesn't hold (its ``payload`` is null).  Records are read in the
    order in which they are stored, neighbours together.  A record that
    doesn't match its digest is an error."""
    folder = scratch.path("archives")
    fields = {"id": pa.string(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(),
              "payload_digest": pa.string(), "refers_to": pa.string(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = _store(folder)
        for batch in batches:
            for own in _runs(batch, "file"):
                places = list(zip(own.column(1).to_pylist(), own.column(2).to_pylist()))
                with store.open_input_file(f"{where}/{own.column(0)[0].as_py()}") as source:
                    while places:
                        start, end, many = places[0][0], sum(places[0]), 1
                        while many < len(places) and places[many][0] - end <= _GAP and sum(places[many]) - start <= _STRETCH:
                            end, many = sum(places[many]), many + 1
                        data = source.read_at(end - start, start)
                        records = [_parse(data[at - start:at - start + length]) for at, length in places[:many]]
                        yield pa.RecordBatch.from_pylist(records, pa.schema(fields))
                        places = places[many:]

    stretch = F.floor(F.col("offset") / _STRETCH)
    return captures.select("file", "offset", "length").repartition(F.col("file"), stretch).sortWithinPartitions("file", "offset").mapInArrow(
        run, "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload binary")
