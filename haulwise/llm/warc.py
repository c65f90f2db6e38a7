"""Web archives: write pages as WARC, make monolithic archives seekable, read records back.

An archive that was compressed as one gzip stream can only be read from its
start. `normalise` inflates each such file once, as a stream, writes every
record again as a gzip member of its own and a sidecar index of offsets beside
the new archive. `read_records` then fetches single records by offset.

Files are reached through `pyarrow.fs`, so the shared folder may be a mounted
disk or an object store. Files are named anew for each attempt of a task, and
only those of finished tasks are returned.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.workspace import Workspace

CHUNK = 1 << 20
# Payloads below this size are always stored in full.
REVISIT_BYTES = 1000


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; control characters can't break out of the line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", "%20"),
                               F.lit("\r\n")), F.lit(""))


def with_revisits(pages: DataFrame, work: Workspace) -> DataFrame:
    """Adds digest, payload_bytes and refers_to, the page with the largest id of those with the same large payload."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"),
                         F.octet_length(payload).alias("payload_bytes"))
    large = pages.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    ids = pages.filter(F.col("payload_bytes") >= REVISIT_BYTES).select("page_id", "digest").distinct()
    revisits = work.store(ids.join(large, "digest").filter("page_id != first_id").select(
        "page_id", "digest", F.col("first_id").alias("refers_to")), "revisits")
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one WARC record per row of `with_revisits`, each file compressed as a single gzip stream."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _header("Content-Length", F.octet_length(body)), F.lit("\r\n"), body, F.lit("\r\n\r"))
    # the text writer ends each row with the newline that ends the record
    pages.select(record.alias("value")).write.option("compression", "gzip").text(path)


def inflated_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Header fields, header bytes and payload of each record of a gzip stream of one or many members."""
    stream, data, ended = zlib.decompressobj(31), bytearray(), False

    def more() -> bool:
        nonlocal stream, ended
        for chunk in chunks:
            while chunk:
                data.extend(stream.decompress(chunk))
                chunk = stream.unused_data
                if stream.eof:
                    stream = zlib.decompressobj(31)
            return True
        ended = True
        return False

    while True:
        seen = 0
        while (end := data.find(b"\r\n\r\n", max(0, seen - 3))) < 0:
            seen = len(data)
            if not more():
                if data.strip():
                    raise ValueError("an archive ends within a record's header")
                return
        head = bytes(data[:end + 4])
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)
        size = int(fields["Content-Length"])
        while len(data) < end + 8 + size:
            if not more():
                raise ValueError("an archive ends within a record")
        yield fields, head, bytes(data[end + 4:end + 4 + size])
        del data[:end + 8 + size]


def normalise(archives: DataFrame, root: str) -> DataFrame:
    """Rewrite each archive of column `path` with one gzip member per record; returns the new archives and indexes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(root)
        files.create_dir(base, recursive=True)
        for batch in batches:
            made = []
            for path in batch.column(0).to_pylist():
                source, at = FileSystem.from_uri(path)
                name, offset = f"{base}/{uuid.uuid4().hex}", 0
                with source.open_input_stream(at, compression=None) as old, \
                        files.open_output_stream(f"{name}.warc.gz", compression=None) as new, \
                        files.open_output_stream(f"{name}.idx", compression=None) as index:
                    for _, head, payload in inflated_records(iter(lambda f=old: f.read(CHUNK), b"")):
                        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = packer.compress(head + payload + b"\r\n\r\n") + packer.flush()
                        new.write(member)
                        index.write(f"{offset} {len(member)}\n".encode())
                        offset += len(member)
                made.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.string())], names=["archive"])

    return archives.select("path").mapInArrow(run, "archive string")


def read_records(archives: DataFrame, root: str) -> DataFrame:
    """One row per record of normalised archives, found through their indexes: its header fields and payload."""
    schema = "record_id string, record_type string, uri string, digest string, refers_to string, payload binary"
    names = ["WARC-Record-ID", "WARC-Type", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Refers-To"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = FileSystem.from_uri(root)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with files.open_input_stream(f"{archive}.idx", compression=None) as index:
                    entries = [tuple(map(int, line.split())) for line in index.read().decode().splitlines()]
                with files.open_input_file(f"{archive}.warc.gz") as data:
                    for at in range(0, len(entries), 200):
                        rows = []
                        for offset, size in entries[at:at + 200]:
                            data.seek(offset)
                            (fields, _, payload), = inflated_records(iter([data.read(size)]))
                            rows.append((*[fields.get(n) for n in names], payload))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(v, t) for v, t in zip(zip(*rows, strict=True), [*[pa.string()] * 5, pa.binary()],
                                                            strict=True)],
                            names=[c.split()[0] for c in schema.split(", ")])

    return archives.mapInArrow(run, schema)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive `pages` (page_id, url, html), normalise the archives and describe every record read back.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to. Of
    pages with equal payloads of at least 1000 bytes the one with the largest
    page_id is stored in full and the others refer to it; a null html is an
    empty payload. Rows that repeat a page give a record each.
    """
    spark, work = pages.sparkSession, Workspace(pages.sparkSession, "warc")
    write_archives(with_revisits(pages, work), work.path("archives"))
    written = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(work.path("archives"))
    single = written.select("path").repartition(max(1, spark.sparkContext.defaultParallelism * 4))
    archives = work.store(normalise(single, work.path("records")), "normalised")
    read = read_records(archives.repartition(spark.sparkContext.defaultParallelism * 4), work.path("records"))

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    records = work.store(read.select(
        page("record_id").alias("page_id"), "record_type", page("refers_to").alias("refers_to"),
        F.octet_length("payload").cast("long").alias("stored"), F.sha1("payload").alias("sha1"),
        F.substring("digest", 6, 40).alias("named")), "read")
    full = records.filter("record_type = 'response'").select(F.col("page_id").alias("refers_to"),
                                                             F.col("sha1").alias("named"),
                                                             F.col("stored").alias("full")).distinct()
    return records.join(full, ["refers_to", "named"], "left").select(
        "page_id", F.coalesce("full", "stored").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("named")).otherwise(F.col("sha1")).alias("payload_digest"),
        "record_type", "refers_to")
