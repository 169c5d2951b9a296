"""Web pages as sharded WARC files: one gzip member a record, equal payloads stored once.

The layout depends on the pages and the file size alone, not on partitions or retries: records'
sizes are sorted by page and summed up, and a file takes the records that begin within its span.
Only then do the records themselves go to the task of their file, once and compressed.  Every attempt writes under a name of its own.  Once all
files are written, those that a finished task reported get their final names, and a manifest that
lists them is written last.  Readers open only files in the manifest.

Files are opened through PyArrow, so the folder may lie in any store that it knows.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from adtally.llm.components import saved
from adtally.llm.words import pieces

#: Compressed bytes of a file.  Records aren't cut, so a file may exceed this by one record.
FILE_BYTES = 32 << 20
#: Shorter payloads are stored again instead of being referred to.
LEAST_SHARED = 100
#: Repeated payloads (about 100 bytes each) that every task gets; if there are more, they are joined by shuffling.
FEW = 100_000
#: Tasks among which the copies of one payload are dealt then.
SALTS = 16
#: Unpacked bytes that a reader hands on at once.
BATCH_BYTES = 8 << 20

MANIFEST = "_manifest"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = pa.schema({"page_id": pa.int64(), "url": pa.large_string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
                      "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.large_binary()})


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` into the new folder ``folder``; returns its manifest.

    Of the pages with equal payloads of ``LEAST_SHARED`` bytes or more, the one with the smallest id
    is stored and the others refer to it.  Pages without an id are never referred to, and rows
    that repeat the smallest id are all stored.  A null payload is an empty one, a missing address
    has no header, and spaces and control characters in addresses are percent-encoded.  ``date`` is the records' date;
    being fixed, it keeps reruns identical.  Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"))
    stored = saved(rows.mapInArrow(lambda batches: _responses(batches, date),
                                   "page_id long, url string, digest string, payload_bytes long, record binary"))
    records = _with_first(stored).mapInArrow(lambda batches: _copies(batches, date), "page_id long, url string, digest string, record binary")
    starts = _file_starts(records, file_bytes)
    attempts = f"{folder}/_attempts-{uuid.uuid4().hex[:12]}"
    files = saved(records.mapInArrow(lambda batches: _numbered(batches, starts), "page_id long, url string, digest string, record binary, number int")
                  .select("number", "page_id", F.xxhash64("digest", "url").alias("tie"), "record")
                  .repartitionById(max(1, len(starts)), F.col("number")).sortWithinPartitions("number", "page_id", "tie")
                  .select("number", "record").mapInArrow(lambda batches: _written(batches, attempts),
                                                         "number int, attempt string, records long, bytes long, sha256 string"))
    named = saved(files.mapInArrow(lambda batches: _named(batches, folder),
                                   "number int, file string, records long, bytes long, sha256 string"))
    named.write.parquet(f"{folder}/{MANIFEST}")
    store, path = _store(attempts)
    if store.get_file_info(path).type != fs.FileType.NotFound:
        store.delete_dir(path)
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records in the files of a folder's manifest.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``; the
    last is null for records that refer to another page, and for all if ``payloads`` is false.
    Each stored payload is checked against its digest, and a damaged file fails the read.
    """
    files = spark.read.parquet(f"{folder}/{MANIFEST}").select("number", "file")
    count = files.agg(F.max("number")).first()[0]
    return files.repartitionById((count or 0) + 1, F.col("number")).mapInArrow(
        lambda batches: _read(batches, folder, payloads),
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def _with_first(stored: DataFrame) -> DataFrame:
    """Add ``first``, the page that each copy refers to, and drop the copies' own records."""
    copied = saved(stored.where((F.col("payload_bytes") >= LEAST_SHARED) & F.col("page_id").isNotNull()).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    if copied.count() <= FEW:
        joined = stored.join(F.broadcast(copied), "digest", "left")
    else:
        # A payload may fill a large part of all pages, so its pages are dealt among several tasks.
        salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
        joined = saved(stored.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)))
                       .join(copied.withColumn("salt", salts), ["digest", "salt"], "left"))
    other = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    return joined.select("page_id", "url", "digest", "payload_bytes", F.when(other, F.col("first")).alias("first"),
                         F.when(~other, F.col("record")).alias("record"))


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _record(kind: str, page: int | None, url: str | None, digest: str, size: int, date: str, payload: bytes = b"",
            more: tuple[str, ...] = ()) -> bytes:
    """One WARC record as a gzip member."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    address = () if url is None else ("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),)
    head = "\r\n".join(("WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_name(page)}", f"WARC-Date: {date}", *address, *more,
                        f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
                        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "\r\n"))
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _responses(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """Each page as a record that holds its payload."""
    for batch in batches:
        for piece in pieces(batch, "payload"):
            ids, urls = piece.column("page_id").to_pylist(), piece.column("url").to_pylist()
            texts = [text.as_buffer().to_pybytes() for text in piece.column("payload").cast(pa.large_binary())]
            digests = [hashlib.sha256(text).hexdigest() for text in texts]
            records = [_record("response", page, url, digest, len(text), date, text)
                       for page, url, digest, text in zip(ids, urls, digests, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("page_id"), piece.column("url"), pa.array(digests, pa.string()),
                 pa.array(map(len, texts), pa.int64()), pa.array(records, pa.binary())],
                ["page_id", "url", "digest", "payload_bytes", "record"])


def _copies(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """All records, with those of the copies written."""
    for batch in batches:
        copies = batch.filter(pc.is_null(batch.column("record")))
        written = [_record("revisit", row["page_id"], row["url"], row["digest"], row["payload_bytes"], date,
                           more=(f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_name(row['first'])}"))
                   for row in copies.drop_columns(["record"]).to_pylist()]
        for rows, records in ((batch.filter(pc.is_valid(batch.column("record"))), None), (copies, written)):
            columns = rows.select(["page_id", "url", "digest", "record"])
            yield columns if records is None else columns.set_column(3, "record", pa.array(records, pa.binary()))


def _key(page: int | None, digest: str) -> tuple[int, str]:
    """Orders records by page, those without an id first."""
    return -2**63 if page is None else page, digest


def _file_starts(records: DataFrame, file_bytes: int) -> list[tuple[int, str]]:
    """The key of each file's first record: as many as there are files."""
    order = ("page_id", "digest")
    sizes = saved(records.select(*order, F.length("record").cast("long").alias("size")).repartitionByRange(*order)
                  .sortWithinPartitions(*order).mapInArrow(_summed, "page_id long, digest string, size long, part int, at long"))
    before, total = {}, 0
    for part in sizes.groupBy("part").agg(F.sum("size").alias("bytes")).orderBy("part").collect():      # one row a partition
        before[part.part], total = total, total + part.bytes
    parts = records.sparkSession.createDataFrame(list(before.items()), "part int, start long")
    begin = F.col("start") + F.col("at")
    first = sizes.join(F.broadcast(parts), "part").groupBy(F.call_function("div", begin, F.lit(file_bytes)).alias("file")) \
        .agg(F.min_by(F.struct(*order), begin).alias("first")).orderBy("file").collect()
    return sorted({_key(*row["first"]) for row in first})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition's number, and the size of all its records before each."""
    part, at = TaskContext.get().partitionId(), 0
    for batch in batches:
        sums = at + np.cumsum(batch.column("size").to_numpy())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sums), part, np.int32)),
                                          pa.array(sums - batch.column("size").to_numpy())], [*batch.schema.names, "part", "at"])
        at = int(sums[-1]) if len(sums) else at


def _numbered(batches: Iterator[pa.RecordBatch], starts: list[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    """Add the number of each record's file."""
    for batch in batches:
        keys = zip(batch.column("page_id").to_pylist(), batch.column("digest").to_pylist(), strict=True)
        yield batch.append_column("number", pa.array([bisect.bisect_right(starts, _key(*key)) - 1 for key in keys], pa.int32()))


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _written(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Write the records, which come in order of their file; a row for each file."""
    store, path = _store(folder)
    store.create_dir(path)
    out, done = None, []

    def close() -> None:
        if out:
            out.close()
            done.append((number, name, records, size, digest.hexdigest()))
    for batch in batches:
        for file, record in zip(batch.column("number").to_pylist(), batch.column("record"), strict=True):
            if out is None or file != number:
                close()
                number, name, records, size, digest = file, f"{folder}/{file:08d}-{uuid.uuid4().hex}", 0, 0, hashlib.sha256()
                out = store.open_output_stream(f"{path}/{name.rsplit('/', 1)[1]}")
            data = record.as_buffer()
            out.write(data)
            digest.update(data)
            records, size = records + 1, size + len(data)
    close()
    yield _rows(done, {"number": pa.int32(), "attempt": pa.string(), "records": pa.int64(), "bytes": pa.int64(), "sha256": pa.string()})


def _named(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Give the written files their final names.  A repeated task finds some of them renamed."""
    store, path = _store(folder)
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            name, attempt = f"pages-{row['number']:08d}.warc.gz", _store(row["attempt"])[1]
            if store.get_file_info(attempt).type != fs.FileType.NotFound:
                store.move(attempt, f"{path}/{name}")
            done.append((row["number"], name, row["records"], row["bytes"], row["sha256"]))
        yield _rows(done, {"number": pa.int32(), "file": pa.string(), "records": pa.int64(), "bytes": pa.int64(), "sha256": pa.string()})


def _rows(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(types, row, strict=True)) for row in rows], pa.schema(types))


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """The content of each gzip member."""
    unpacker, content, data = zlib.decompressobj(31), [], b""
    while data or (data := source.read(1 << 18)):
        content.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(content)
            unpacker, content = zlib.decompressobj(31), []
    if content:
        raise ValueError("the file ends within a record")


def _page(name: str) -> int | None:
    """The page that ``_name`` names."""
    page = name.removeprefix("<urn:page:").removesuffix(">")
    return int(page) if page else None


def _read(batches: Iterator[pa.RecordBatch], folder: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    store, path = _store(folder)
    for batch in batches:
        for name in batch.column("file").to_pylist():
            rows, size = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                for member in _members(source):
                    rows.append(_parsed(member, name, payloads))
                    size += len(member) if payloads else 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def _parsed(member: bytes, file: str, payloads: bool) -> dict:
    head, rest = member.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{file}: the payload of {fields['WARC-Record-ID']} does not match its digest")
    refers = fields.get("WARC-Refers-To")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": _page(refers) if refers else None,
            "payload": payload if payloads and kind == "response" else None}
