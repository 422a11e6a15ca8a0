"""WARC archives as tables of record chunks.

A payload of any size is handled as rows of (record, chunk number, bytes), and
its SHA-1 digest is carried along from chunk to chunk. Written out, the chunks
after the first are WARC continuation records, so no reader needs more memory
than one chunk takes. Spark's text source writes and reads the files: records
are the "lines" between version marks, which lets one archive be read by many
tasks.

Of records with the same payload, one is a response and the others are
revisits, which carry no payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.storage import stored

#: Payload bytes in a chunk.
CHUNK_BYTES = 1 << 20
VERSION = b"WARC/1.0\r\n"
#: What the payload of a response follows in its first record.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

CHUNKS = "id bigint, uri string, chunk int, last boolean, data binary, digest string, size bigint"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def split_payload(payload: memoryview, most: int = CHUNK_BYTES) -> Iterator[memoryview]:
    """Runs of at most so many bytes, cut so that none holds a version mark; an empty payload is one run."""
    start = 0
    while True:
        end = min(start + most, len(payload))
        mark = bytes(payload[start:end]).find(VERSION)
        if mark >= 0:
            end = start + mark + 4
        yield payload[start:end]
        start = end
        if start == len(payload):
            return


def chunk_table(pages: DataFrame, record_id: str, uri: str, payload: str, most: int = CHUNK_BYTES) -> DataFrame:
    """Payloads as rows of CHUNKS; the last chunk has the digest and size of all. A null payload is an empty one."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, held = [], 0
            for i, (key, address) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                value = batch.column(2)[i].as_buffer()
                data, digest, done = memoryview(value or b""), hashlib.sha1(), 0
                for number, part in enumerate(split_payload(data, most)):
                    digest.update(part)
                    done += len(part)
                    last = done == len(data)
                    rows.append((key, address, number, last, bytes(part), _base32(digest.digest()) if last else None, done))
                    held += len(part)
                    if held >= most:
                        yield _rows(rows, CHUNKS)
                        rows, held = [], 0
            yield _rows(rows, CHUNKS)

    return pages.select(F.col(f"`{record_id}`").cast("bigint"), F.col(f"`{uri}`").cast("string"), F.col(f"`{payload}`").cast("string").cast("binary")).mapInArrow(cut, CHUNKS)


_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(column, _TYPES[kind]) for column, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _record(kind: str, urn: str, uri: str | None, block: bytes, *more: str) -> bytes:
    """One WARC record without its final line end, which the text writer adds."""
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{urn}>", "WARC-Date: 1970-01-01T00:00:00Z", *more, f"Content-Length: {len(block)}"]
    if uri:
        lines.insert(2, "WARC-Target-URI: " + "".join(uri.split()))
    return VERSION + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n"


def _urn(key: int | None, digest: str) -> str:
    return f"urn:page:{'' if key is None else key}:{digest}"


def write_archives(pages: DataFrame, path: str, record_id: str = "page_id", uri: str = "url", payload: str = "html", most: int = CHUNK_BYTES) -> None:
    """Write one record for each row into WARC files in the new folder path.

    Of equal payloads, the row with the largest id is the response (repeated
    rows of it too) and the others revisit it. Rows without an id are
    responses only where no row with an id has the same payload.
    """
    # Only digests meet other digests; payloads stay with their rows and are never shuffled.
    sizes = stored(chunk_table(pages, record_id, uri, payload, most).where("last").select("id", "digest"), "digests")
    firsts = sizes.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = stored(sizes.join(firsts, "digest").where("id < first or (id is null and first is not null)").groupBy("id", "digest").agg(F.max("first").alias("first")), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, held = [], 0
            for i, (key, address, digest, first) in enumerate(zip(*(batch.column(k).to_pylist() for k in (0, 1, 3, 4)))):
                data, urn = memoryview(batch.column(2)[i].as_buffer() or b""), _urn(key, digest)
                told = [f"WARC-Payload-Digest: sha1:{digest}"]
                if first is not None:
                    records.append(_record("revisit", urn, address, b"", *told, f"WARC-Profile: {REVISIT_PROFILE}",
                                           f"WARC-Refers-To: <{_urn(first, digest)}>", f"WARC-Payload-Length: {len(data)}"))
                    continue
                parts = split_payload(data, most)
                part, number, done = next(parts), 1, 0
                while part is not None:
                    done, after = done + len(part), next(parts, None)
                    about = [] if number == 1 and after is None else [f"WARC-Segment-Number: {number}"]
                    if number > 1:
                        about += [f"WARC-Segment-Origin-ID: <{urn}>"] + [f"WARC-Segment-Total-Length: {done + len(HTTP_HEAD)}"] * (after is None)
                    head = ["Content-Type: application/http;msgtype=response", *told] if number == 1 else []
                    records.append(_record("response" if number == 1 else "continuation", urn if number == 1 else f"{urn}:{number}", address,
                                           HTTP_HEAD * (number == 1) + bytes(part), *head, *about))
                    held += len(part)
                    part, number = after, number + 1
                    if held >= most:
                        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])
                        records, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    own = pages.select(F.col(f"`{record_id}`").cast("bigint").alias("id"), F.col(f"`{uri}`").cast("string").alias("uri"),
                       F.coalesce(F.col(f"`{payload}`").cast("string"), F.lit("")).cast("binary").alias("data"))
    own = own.withColumn("digest", sha1_base32(F.col("data")))
    same = own["digest"].eqNullSafe(revisits["digest"]) & own["id"].eqNullSafe(revisits["id"])
    (own.join(F.broadcast(revisits) if revisits.count() <= 200_000 else revisits, same, "left")
     .select(own["id"], "uri", "data", own["digest"], "first")
     .mapInArrow(write, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\r\n").text(path))


def sha1_base32(data):
    """Bare upper-case base32 of the SHA-1 digest of a binary column."""
    bits = F.concat(*(F.lpad(F.conv(F.substring(F.sha1(data), k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)))
    return F.translate(bits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


RECORDS = "type string, urn string, refers_to string, uri string, segment int, last boolean, digest string, size bigint, data binary"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files below path as rows of RECORDS, in chunks as they were written.

    data is the payload part of the record, size its length (for a revisit,
    that of the payload it stands for) and digest what the archive says of the
    whole payload. Raises an error if a record is shorter or longer than it says.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(0):
                head, _, block = value.as_py().partition(b"\r\n\r\n")
                if not block:
                    continue  # what stands before a file's first record
                fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n"))
                length = int(fields["Content-Length"])
                if len(block) != length + 4:
                    raise ValueError(f"record {fields['WARC-Record-ID']} has {len(block) - 4} bytes instead of {length}")
                kind, data = fields["WARC-Type"], block[:length]
                if kind == "response":
                    data = data.partition(b"\r\n\r\n")[2]
                urn = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])[1:-1]
                rows.append((kind, urn, fields.get("WARC-Refers-To", "")[1:-1] or None, fields.get("WARC-Target-URI"), int(fields.get("WARC-Segment-Number", 1)),
                             "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields,
                             fields.get("WARC-Payload-Digest", "")[5:] or None, int(fields.get("WARC-Payload-Length", len(data))), data))
            yield _rows(rows, RECORDS)

    lines = spark.read.option("lineSep", VERSION.decode()).option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, RECORDS)


def payload_digests(records: DataFrame) -> DataFrame:
    """type, urn, refers_to, uri, size, digest of every record, computed anew from the payloads read.

    Records in one piece are digested where they are read. The chunks of
    longer ones are put in order and streamed through one running digest.
    """
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        urn, seen, size, digest = None, 0, 0, None
        for batch in batches:
            rows = []
            for key, segment, last, data in zip(*(c.to_pylist() for c in batch.columns)):
                if key != urn:
                    urn, seen, size, digest = key, 0, 0, hashlib.sha1()
                if segment == seen + 1:  # a repeated row's chunks come twice
                    digest.update(data)
                    seen, size = segment, size + len(data)
                    if last:
                        rows.append((urn, size, _base32(digest.digest())))
            yield _rows(rows, "whole string, size bigint, digest string")

    parts = records.where("segment > 1 or not last").select("urn", "segment", "last", "data")
    long = parts.repartition("urn").sortWithinPartitions("urn", "segment").mapInArrow(stream, "whole string, size bigint, digest string")
    short = records.where("segment = 1").withColumn("read", F.when(F.col("type") == "revisit", F.col("digest")).when(F.col("last"), sha1_base32(F.col("data")))).drop("data")
    whole = short.where("last").select("type", "urn", "refers_to", "uri", "size", F.col("read").alias("digest"))
    return whole.unionByName(short.where("not last").drop("size", "digest").join(long, F.col("urn") == F.col("whole"))
                             .select("type", "urn", "refers_to", "uri", "size", "digest"))


def id_of(urn):
    """The id that a record of write_archives was made from."""
    return F.split(F.col(urn), ":")[2].try_cast("bigint")
