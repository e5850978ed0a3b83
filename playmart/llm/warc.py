"""Write web pages to WARC archives and read them back.

Long records are written in segments: the first keeps the record's id, the
others are ``continuation`` records that name it and carry their number, the
last one also the total length.  Payloads are framed as chunked HTTP bodies.
Reading groups the segments by the record they belong to, puts them in order,
checks the total length and decodes the chunks.

Records are written and read by Spark's own file sources, so archives can lie
in any storage that Spark reaches, and a retried task leaves no halves.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.common import BATCH_ROWS, saved

#: Bytes of a record's block from which it is continued in another record.
SEGMENT_BYTES = 16_384

CHUNK_BYTES = 4096

#: Payloads of at least so many bytes are stored once; others like them refer to it.
REVISIT_BYTES = 1000

RECORDS_PER_FILE = 5000

_PART = (
    "record long, type string, refers_to long, payload_bytes long, stated_digest string, digest string, "
    "total long, segment int, block binary"
)


def _record(kind: str, record_id: str, block: bytes, date: str, *more: str) -> bytes:
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{record_id}>", f"WARC-Date: {date}", *more,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*head, "", ""]).encode("utf-8", "replace") + block


def page_records(page_id: int, url: str, payload: bytes, refers_to: int | None, date: str) -> list[bytes]:
    """The archive records of one page, without the blank lines that end them."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    uri = "".join(c for c in url if c > " ") or f"urn:page:{page_id}"
    about = [f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        block = f"{http}Content-Length: {len(payload)}\r\n\r\n".encode()
        profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record("revisit", str(page_id), block, date, *about, f"WARC-Refers-To: <urn:page:{refers_to}>", profile)]
    chunks = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    body = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0\r\n\r\n"
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + body
    if len(block) <= SEGMENT_BYTES:
        return [_record("response", str(page_id), block, date, *about)]
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    out = [_record("response", str(page_id), parts[0], date, *about, "WARC-Segment-Number: 1")]
    for n, part in enumerate(parts[1:], 2):
        more = [f"WARC-Segment-Origin-ID: <urn:page:{page_id}>", f"WARC-Segment-Number: {n}"]
        if n == len(parts):
            more.append(f"WARC-Segment-Total-Length: {len(block)}")
        out.append(_record("continuation", f"{page_id}:{n}", part, date, *more))
    return out


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) below ``path``; a NULL html is an empty payload.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the
    largest page_id is stored and the others are ``revisit`` records.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.when(F.octet_length("payload") >= REVISIT_BYTES, F.sha1("payload")))
    stored = pages.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
    stored = saved(stored.where("n > 1").drop("n"), "stored-payloads")
    refers = F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to")
    planned = pages.join(stored, "digest", "left").select("page_id", "url", "payload", refers)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [r for row in zip(*(c.to_pylist() for c in batch.columns), strict=True) for r in page_records(*row, date)]
            yield pa.RecordBatch.from_arrays([pa.array(records, type=pa.binary())], names=["value"])

    # Spark's text writer copies the bytes of a string as they are and ends each with the separator.
    lines = planned.mapInArrow(build, "value binary").select(F.col("value").cast("string"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of every record of a gzip-compressed archive."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := file.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.lower()] = value.strip()
            size = int(headers["content-length"])
            block = file.read(size)
            if len(block) < size:
                raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
            yield headers, block


def http_payload(block: bytes) -> bytes:
    """The body of an HTTP response, with chunked framing removed."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _id(urn: str) -> int:
    return int(urn.strip("<>").split(":")[2])


def _part(headers: dict[str, str], block: bytes) -> dict:
    kind, number = headers["warc-type"], headers.get("warc-segment-number")
    out = {"record": _id(headers.get("warc-segment-origin-id", headers["warc-record-id"]))}
    if kind != "continuation":
        out["type"] = kind
        out["stated_digest"] = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
    if kind == "revisit":
        fields = dict(x.lower().split(b": ", 1) for x in block.split(b"\r\n") if b": " in x)
        out |= {"refers_to": _id(headers["warc-refers-to"]), "payload_bytes": int(fields[b"content-length"]), "digest": out["stated_digest"]}
    elif number:
        out |= {"segment": int(number), "block": block, "total": headers.get("warc-segment-total-length")}
        out["total"] = out["total"] and int(out["total"])
    else:
        payload = http_payload(block)
        out |= {"payload_bytes": len(payload), "digest": hashlib.sha1(payload).hexdigest()}
    return out


def _mapped(df: DataFrame, work, schema: str) -> DataFrame:
    """Apply ``work`` (a row's values -> dicts) to every row."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = (out for row in batch.to_pylist() for out in work(**row))
            while some := list(itertools.islice(made, BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(some, schema=arrow)

    return df.mapInArrow(run, schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every page record below ``path``, put together from its segments.

    Returns page_id, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` (hexadecimal SHA-1) and ``intact``: whether all segments
    are there and the payload has the stated digest.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    parts = _mapped(files, lambda content: (_part(*r) for r in parse_records(content)), _PART)
    whole = ["type", "refers_to", "payload_bytes", "stated_digest", "digest", "total"]
    records = parts.groupBy("record").agg(
        *[F.max(c).alias(c) for c in whole],
        F.sort_array(F.collect_list(F.when(F.col("segment").isNotNull(), F.struct("segment", "block")))).alias("parts"),
    )

    def finish(record, type, refers_to, payload_bytes, stated_digest, digest, total, parts):
        if parts:
            block = b"".join(p["block"] for p in parts)
            complete = [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and len(block) == total
            payload = http_payload(block) if complete else b""
            payload_bytes, digest = len(payload), hashlib.sha1(payload).hexdigest()
        yield {
            "page_id": record, "record_type": type, "refers_to": refers_to, "payload_bytes": payload_bytes,
            "payload_digest": digest, "intact": digest == stated_digest,
        }

    return _mapped(
        records, finish,
        "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, intact boolean",
    )
