"""WARC archives of web pages, written and read back with Spark's text files.

Pages are stored as HTTP responses in chunked transfer framing. A long response is cut into
segments: one record and its continuations. Pages whose payload equals that of a stored page
become revisit records, which carry no payload.

Reading cuts the files at record boundaries, so a file can be of any size: a compressed one is
streamed by one task, another can be split between tasks. Continuations are grouped by the record that they continue, put in order, checked
against the stated total length, joined and freed from their framing. The writer frames payloads so
that they can never contain a record boundary themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from .words import slices

VERSION = b"WARC/1.1\r\n"
#: No part of it repeats its beginning, so a reader cannot miss it where one buffer ends and the next begins.
BOUNDARY = "WARC/1.1\r\n"
#: Ordinary long pages take several segments.
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 8 << 10
LEAST_REVISIT_BYTES = 1000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_SPLIT_VERSION = re.compile(rb"(?<=WARC)(?=/1\.1\r\n)")
_RECORD = ("record_id string, record_type string, page_id long, refers_to long, payload_bytes long, "
           "payload_digest string, origin_id string, segment int, total_bytes long, block binary")


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing; no chunk holds the version line of a record."""
    parts = [p[i:i + size] for p in _SPLIT_VERSION.split(payload) for i in range(0, len(p), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body; a body cut short or badly framed is an error."""
    parts, at = [], 0
    while True:
        line = framed.index(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if framed[at:at + 2] != b"\r\n":
            raise ValueError("chunk does not end where it should")
        parts.append(framed[line + 2:at])
        at += 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return VERSION + lines.encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with as many continuations as it needs."""
    record_id = f"<urn:uuid:{page['record_id']}>"
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    fields = {
        "WARC-Record-ID": record_id, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url or None,
        "WARC-Payload-Digest": f"sha1:{page['digest']}", "Page-ID": page["page_id"],
        "Payload-Length": page["size"],
    }
    if page["refers_to"] is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record({"WARC-Type": "revisit", **fields, "WARC-Profile": profile,
                       "Refers-To-Page-ID": page["refers_to"], "Content-Type": "application/http; msgtype=response"},
                      _HTTP + b"\r\n")
        return
    body = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked((page["html"] or "").encode())
    segments = [body[i:i + segment_bytes] for i in range(0, len(body), segment_bytes)]
    fields["Content-Type"] = "application/http; msgtype=response"
    if len(segments) > 1:
        fields["WARC-Segment-Number"] = 1
    yield _record({"WARC-Type": "response", **fields}, segments[0])
    for number, segment in enumerate(segments[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{page['record_id']}-{number}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(body) if number == len(segments) else None}, segment)


def write_archive(pages: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files into the new folder ``folder``.

    Among pages whose payloads are equal and at least ``LEAST_REVISIT_BYTES`` long, the one with the
    largest page_id is stored and the others refer to it. Null html is an empty payload. Rows that
    repeat a page_id are each stored; a null page_id is never referred to.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    digested = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                            F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    equal = (digested.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest")
             .agg(F.max("page_id").alias("kept"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("kept")), F.col("kept"))
    decided = digested.join(equal, "digest", "left").select(
        F.expr("uuid()").alias("record_id"), "page_id", "url", F.when(refers.isNull(), F.col("html")).alias("html"),
        "digest", "size", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                records = [r for page in part.to_pylist() for r in page_records(page, segment_bytes)]
                yield pa.record_batch([pa.array(records, pa.binary())], names=["record"])

    records = decided.mapInArrow(write, "record binary").select(F.col("record").cast("string"))
    records.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def parse_record(data: bytes) -> dict:
    """Header fields (lower-case names) and ``block`` of one record, without what follows its stated length."""
    head, _, rest = data.removeprefix(VERSION).partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    size = int(fields["content-length"])
    if len(rest) < size or rest[size:].strip(b"\r\n"):
        raise ValueError(f"record {fields.get('warc-record-id')} does not have its stated length")
    return fields | {"block": rest[:size]}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, with its block as stored."""

    def number(text: str | None) -> int | None:
        return int(text) if text else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data in batch.column("value"):
                r = parse_record(data.as_py())
                rows.append({
                    "record_id": r.get("warc-record-id"), "record_type": r.get("warc-type"),
                    "page_id": number(r.get("page-id")), "refers_to": number(r.get("refers-to-page-id")),
                    "payload_bytes": number(r.get("payload-length")),
                    "payload_digest": (r.get("warc-payload-digest") or "").removeprefix("sha1:") or None,
                    "origin_id": r.get("warc-segment-origin-id") or r.get("warc-record-id"),
                    "segment": number(r.get("warc-segment-number")),
                    "total_bytes": number(r.get("warc-segment-total-length")), "block": r["block"]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("page_id", pa.int64()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("origin_id", pa.string()), ("segment", pa.int32()), ("total_bytes", pa.int64()),
                        ("block", pa.binary())])
    lines = spark.read.option("lineSep", BOUNDARY).text(folder).where("value != ''")
    lines = lines.select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(parse, _RECORD)


def reassemble(records: DataFrame) -> DataFrame:
    """One row per page: continuations joined to their record in segment order.

    A record with missing or repeated segments, or a length other than the one stated, is an error.
    """
    parts = records.where(F.col("segment").isNotNull())
    ordered = F.array_sort(F.collect_list(F.struct("segment", "block", "total_bytes")))
    first = [F.max_by(c, F.col("record_type") != "continuation").alias(c)
             for c in ("record_id", "record_type", "page_id", "refers_to", "payload_bytes", "payload_digest")]
    grouped = parts.groupBy("origin_id").agg(*first, ordered.alias("parts"))
    numbers = F.transform("parts", lambda p: p["segment"])
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + F.octet_length(p["block"]))
    sound = (numbers == F.sequence(F.lit(1), F.size("parts"))) & (length == F.element_at("parts", -1)["total_bytes"])
    joined = F.when(F.coalesce(sound, F.lit(False)), F.transform("parts", lambda p: p["block"])).otherwise(
        F.raise_error(F.concat(F.lit("segments do not add up: "), "origin_id")))
    columns = ["record_type", "page_id", "refers_to", "payload_bytes", "payload_digest"]
    return (records.where(F.col("segment").isNull()).select(*columns, F.array("block").alias("blocks"))
            .unionByName(grouped.select(*columns, joined.alias("blocks"))))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) of every archived page.

    ``payload`` is null for revisits, whose length and digest are those of the page they refer to.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, blocks in zip(batch.column("record_type").to_pylist(), batch.column("blocks")):
                head, _, body = b"".join(blocks.as_py()).partition(b"\r\n\r\n")
                framed = b"transfer-encoding: chunked" in head.lower()
                payloads.append(None if kind == "revisit" else unchunked(body) if framed else body)
            yield pa.record_batch([*batch.columns[:5], pa.array(payloads, pa.binary())],
                                  names=[*batch.schema.names[:5], "payload"])

    pages = reassemble(read_records(spark, folder)).mapInArrow(
        decode, "record_type string, page_id long, refers_to long, payload_bytes long, payload_digest string, "
                "payload binary")
    # What was read is measured anew; only revisits rely on what their record states.
    return pages.withColumn("payload_bytes", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")).withColumn(
        "payload_digest", F.coalesce(F.sha1("payload"), "payload_digest"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to new WARC files in the shared folder, read them back and describe each page."""
    archive = new_output_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_pages(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
