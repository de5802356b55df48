"""Web archives (WARC 1.1) written from a table of pages, and read as a table of chunks.

The reader never holds a whole record. It streams each archive and gives one
row per chunk of a payload, with the record's id, the chunk's number, and the
size and SHA-1 digest of the payload up to there. The last chunk's row so
describes the full payload, whatever its length. The writer copies payloads to
the archive piece by piece too. A payload that occurs more than once is stored
once; the other records are revisits of that one.

Archives are written by the tasks themselves to shared storage, under a new name
for each attempt. Only files of finished tasks are listed, so a lost executor
leaves at most a file that nobody reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.common import new_folder, stored, table

CHUNK = 1 << 20  # bytes of a payload in one row
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("refers_to_id", pa.string()), ("chunk", pa.int32()), ("data", pa.binary()), ("bytes_so_far", pa.int64()),
    ("digest_so_far", pa.string()), ("last", pa.bool_())])
CHUNKS_DDL = ("record_id string, record_type string, page_id long, url string, refers_to_id string, chunk int, data binary, "
              "bytes_so_far long, digest_so_far string, last boolean")


def record_id(page_id: int | None, digest: str) -> str:
    """The same for the same page and payload, so that a revisit can name a record in another archive."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def base32(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def _write(out, row: dict, payload: memoryview, date: str) -> None:
    digest = base32(row["digest"])
    revisit = row["record_type"] == "revisit"
    head = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": record_id(row["page_id"], digest), "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(HTTP_HEAD) + (0 if revisit else len(payload)),
    }
    if row["page_id"] is not None:
        head["X-Page-ID"] = row["page_id"]
    if revisit:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_id(row["original"], digest)}
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, filename="", mtime=0) as member:
        member.write(("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n").encode() + HTTP_HEAD)
        for at in range(0, 0 if revisit else len(payload), CHUNK):
            member.write(payload[at:at + CHUNK])
        member.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write one record per row (page_id, url, html) to gzip-compressed archives; returns their paths.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest page_id holds the payload and the others are revisits; rows
    that tie on it all hold it. A null html is an empty payload, and a null
    page_id ranks below all others. Other columns are left out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = (pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
                .filter(F.col("size") >= min_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    rows = rows.join(stored(repeated, "repeated-payloads"), "digest", "left").withColumn(
        "record_type", F.when(revisit, "revisit").otherwise("response"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        records = 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                payloads = batch["payload"]
                for i, row in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                    _write(out, row, memoryview(payloads[i].as_buffer()), date)
                    records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return stored(rows.mapInArrow(write, "path string, records long"), "archives")


def _head(stream) -> dict[str, str] | None:
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def chunks_of(stream, chunk: int = CHUNK):
    """Rows of one archive, as tuples in the order of CHUNKS, read from an uncompressed stream."""
    while (head := _head(stream)) is not None:
        left = int(head["content-length"])
        while left:  # the HTTP head
            line = stream.readline()
            left -= len(line)
            if line in (b"\r\n", b"\n"):
                break
        page = head.get("x-page-id")
        about = (head["warc-record-id"], head["warc-type"], None if page is None else int(page), head.get("warc-target-uri"), head.get("warc-refers-to"))
        if head["warc-type"] == "revisit":
            yield *about, 0, None, None, head["warc-payload-digest"].removeprefix("sha1:"), True
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(chunk, left))
            if left and not data:
                raise EOFError(f"{head['warc-record-id']} ends {left} bytes early")
            left -= len(data)
            size += len(data)
            digest.update(data)
            yield *about, number, data, size, base64.b32encode(digest.digest()).decode(), left == 0
            number += 1
            if not left:
                break


def read_chunks(archives: DataFrame) -> DataFrame:
    """One row per chunk of every record in the archives that ``path`` names.

    bytes_so_far and digest_so_far cover the payload up to and including the
    chunk. A revisit has one row without data, with the digest of the payload
    it refers to. An empty payload has one empty chunk.
    """
    paths = archives.select("path").collect()  # one per writing task
    if not paths:
        return archives.sparkSession.createDataFrame([], CHUNKS_DDL)

    def read(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(name, compression=None, buffer_size=CHUNK) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in chunks_of(stream):
                        rows.append(row)
                        held += len(row[6] or b"") + 500
                        if held >= 8 * CHUNK:
                            yield pa.RecordBatch.from_pydict(dict(zip(CHUNKS.names, zip(*rows))), CHUNKS)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(CHUNKS.names, zip(*rows))), CHUNKS)

    files = archives.sparkSession.createDataFrame(paths, "path string").repartition(len(paths))
    return files.mapInArrow(read, CHUNKS_DDL)


def payloads(chunks: DataFrame) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Sizes and digests are those of the full payload, for a revisit taken from
    the record it refers to; refers_to is that record's page_id.
    """
    records = stored(chunks.filter("last").drop("data", "chunk", "last", "url"), "records")
    held = (records.filter("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_id"))
            .agg(F.max("page_id").alias("refers_to"), F.max("bytes_so_far").alias("size")))
    named = records.filter("record_type = 'revisit'").join(held, "refers_to_id", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return (named.select("page_id", "size", "digest_so_far", "record_type", "refers_to").toDF(*columns).union(
        records.filter("record_type != 'revisit'")
        .select("page_id", "bytes_so_far", "digest_so_far", "record_type", F.lit(None).cast("long")).toDF(*columns)))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each record's payload."""
    return payloads(read_chunks(write_archives(table(spark, root, "pages"), new_folder(spark, "warc"))))
