"""Web pages as WARC archives, written and read as streams of payload chunks.

A payload travels as rows of (record, chunk number, bytes) of at most
``CHUNK_BYTES``, so no worker holds more than a few chunks of a record, however
large it is.  Reading gives every chunk the running length and SHA-1 digest of
the payload up to its end; the last chunk carries those of the whole.

Pages with equal payloads are stored once: the one with the smallest id is a
``response`` record and the others are ``revisit`` records that refer to it.
Only digests and ids are shuffled to find them, and only digests that occur
more than once are joined back to the pages.

Each task writes archives of its own, under a name that no other attempt
uses, into a folder that all workers share.  Their names become a stored table
when the job has succeeded, and readers open the archives listed there; what a
lost executor left half-written is never read.

Defined results: a null payload is empty.  A null URL gives a record without a
target.  Rows with equal ids and payloads are all responses; a row without an
id is a revisit if another row with its payload has one.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utxolake.session import run_dir
from utxolake.sinks.tables import stored
from utxolake.sources.tables import read_table

CHUNK_BYTES = 1 << 20
#: A task starts another archive after so many compressed bytes.
ARCHIVE_BYTES = 1 << 30

URL_SAFE = "%/:?#[]@!$&'()*+,;=~-._"
ID_PREFIX = "<urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, id_col: str, url_col: str, payload_col: str) -> DataFrame:
    """One row per chunk: id, url, refers_to, payload length and SHA-1, chunk number and data."""
    base = run_dir(pages.sparkSession, "warc-digests")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    copies = stored(
        rows.groupBy("sha1").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("rows")).filter("rows > 1").drop("rows"),
        f"{base}/copies",
    )
    revisits = F.col("first_id").isNotNull() & ~F.col("id").eqNullSafe(F.col("first_id"))
    parts = F.when(revisits, 1).otherwise(F.greatest(F.lit(1), F.ceil(F.octet_length("payload") / CHUNK_BYTES)))
    return (
        rows.join(copies, "sha1", "left")
        .withColumn("refers_to", F.when(revisits, F.col("first_id")))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), parts.cast("int") - 1)))
        .select(
            F.col("id").cast("string").alias("id"), "url", F.col("refers_to").cast("string").alias("refers_to"),
            F.octet_length("payload").cast("long").alias("length"), "sha1", "chunk",
            F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
            .otherwise(F.lit("").cast("binary")).alias("data"),
        )
    )


def record_header(row: dict, written: str) -> bytes:
    """WARC and HTTP header of a record; a revisit keeps the HTTP header of the page it leaves out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['length']}\r\n\r\n"
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"{ID_PREFIX}{quote(row['id'] or '', safe='')}>",
        "WARC-Date": written,
        "WARC-Payload-Digest": "sha1:" + b32encode(bytes.fromhex(row["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["length"]),
    }
    if row["url"] is not None:
        fields["WARC-Target-URI"] = quote(row["url"], safe=URL_SAFE)
    if revisit:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"{ID_PREFIX}{quote(row['refers_to'], safe='')}>"}
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http).encode()


def _writer(folder: str, written: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        archive, name, member = None, "", None

        def done(name: str) -> pa.RecordBatch:
            archive.write(member.compress(b"\r\n\r\n") + member.flush())
            archive.close()
            return pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                if row["chunk"] == 0:
                    if archive and archive.tell() > ARCHIVE_BYTES:
                        yield done(name)
                        archive = None
                    elif archive:
                        archive.write(member.compress(b"\r\n\r\n") + member.flush())
                    if not archive:
                        name = f"pages-{uuid.uuid4().hex}.warc.gz"
                        archive = store.open_output_stream(f"{base}/{name}", compression=None)
                    member = zlib.compressobj(wbits=31)  # a gzip member for each record
                    archive.write(member.compress(record_header(row, written)))
                archive.write(member.compress(row["data"]))
        if archive:
            yield done(name)

    return write


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write one record per page to archives in the new, shared folder ``folder``."""
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(f"{base}/archives", recursive=True)
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = payload_chunks(pages, id_col, url_col, payload_col)
    chunks.mapInArrow(_writer(f"{folder}/archives", written), "archive string").write.parquet(f"{folder}/listing")


def _header(stream) -> dict[str, str]:
    """Header fields up to the blank line; names in lower case."""
    fields = {}
    for line in iter(stream.readline, b"\r\n"):
        if not line:
            raise EOFError("archive ends within a header")
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _page_id(urn: str | None) -> str | None:
    return unquote(urn.removeprefix(ID_PREFIX).removesuffix(">")) or None if urn else None


CHUNK_ROW = pa.schema(
    [("id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int32()),
     ("data", pa.binary()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("is_last", pa.bool_()), ("intact", pa.bool_())]
)


def record_chunks(stream, with_data: bool = True) -> Iterator[dict]:
    """The chunk rows of an archive's records, in order; ``stream`` is its uncompressed content."""
    while stream.readline():
        warc = _header(stream)
        stream.readline()  # HTTP status
        length = int(_header(stream)["content-length"])
        stated = warc["warc-payload-digest"].removeprefix("sha1:")
        target = warc.get("warc-target-uri")
        row = {"id": _page_id(warc["warc-record-id"]), "url": target, "record_type": warc["warc-type"],
               "refers_to": _page_id(warc.get("warc-refers-to"))}
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "data": b"", "bytes_so_far": length, "digest_so_far": stated, "is_last": True, "intact": True}
        else:
            digest, read, chunk = hashlib.sha1(), 0, 0
            while chunk == 0 or read < length:
                data = stream.read(min(CHUNK_BYTES, length - read))
                if len(data) < min(CHUNK_BYTES, length - read):
                    raise EOFError("archive ends within a payload")
                digest.update(data)
                read += len(data)
                so_far = b32encode(digest.digest()).decode()
                yield row | {"chunk": chunk, "data": data if with_data else b"", "bytes_so_far": read, "digest_so_far": so_far,
                             "is_last": read == length, "intact": read < length or so_far == stated}
                chunk += 1
        stream.read(4)


def read_archives(spark: SparkSession, folder: str, with_data: bool = True) -> DataFrame:
    """One row per payload chunk of the archives in ``folder``.

    ``intact`` is false on the last chunk of a payload that does not have the
    digest stated in its record.  Without ``with_data``, the payloads are read
    and checked, but not passed on.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(f"{folder}/archives")
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{base}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                rows, size = [], 0
                for row in record_chunks(stream, with_data):
                    rows.append(row)
                    size += len(row["data"]) + 500
                    if size > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, CHUNK_ROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, CHUNK_ROW)

    listing = spark.read.parquet(f"{folder}/listing")
    schema = ("id string, url string, record_type string, refers_to string, chunk int, data binary, "
              "bytes_so_far long, digest_so_far string, is_last boolean, intact boolean")
    return listing.repartition(max(1, listing.count())).mapInArrow(read, schema)


def page_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    archives = run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives, with_data=False).filter("is_last").select(
        F.col("id").cast("long").alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "intact",
    )
