"""Web archives: pages written as WARC files and read back.

A page becomes a response record whose HTTP message is framed in chunks.  A long
record is cut into segments, the later ones being continuation records, which
may lie in any file.  Of equal large pages one is archived and the others are
revisit records that refer to it.  Reading parses records by their stated
lengths, groups segments by the record that they continue, orders them by number,
checks the total length and decodes the chunks.
"""

from __future__ import annotations

import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.textscan import pieces
from tidemark.session import checkpoint_root

#: Smaller payloads are archived anew each time.
REVISIT_BYTES = 1000
#: The longest block of one record and the longest HTTP chunk.
SEGMENT_BYTES, FRAME_BYTES = 48 << 10, 16 << 10
RECORDS_PER_FILE = 2000
END = "\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
RECORD = "kind string, page_id long, refers_to long, origin string, number int, total long, digest string, block binary"


def _cut(data: bytes, size: int) -> list[bytes]:
    """Parts of at most so many bytes that don't split a character."""
    parts, start = [], 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[start:end])
        start = end
    return parts


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode() + END.encode() + block


def _records(batches):
    for batch in pieces(batches, "html"):
        out = []
        for page in batch.to_pylist():
            payload, own = page["html"].encode(), f"<urn:uuid:{uuid.uuid4()}>"
            url = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "") or None
            fields = {"WARC-Type": "response", "WARC-Record-ID": own, "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url or "about:blank",
                      "WARC-Payload-Digest": f"sha1:{page['digest']}", "Content-Type": "application/http; msgtype=response",
                      "X-Page-ID": page["page_id"], "X-Refers-To-Page-ID": page["refers_to"]}
            if page["refers_to"] is not None:
                fields |= {"WARC-Type": "revisit", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                out.append(_record(fields, HTTP + b"\r\n"))
                continue
            framed = b"".join(b"%x\r\n%s\r\n" % (len(x), x) for x in _cut(payload, FRAME_BYTES))
            block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + framed + b"0\r\n\r\n"
            segments = _cut(block, SEGMENT_BYTES)
            if len(segments) == 1:
                out.append(_record(fields, block))
                continue
            out.append(_record(fields | {"WARC-Segment-Number": 1}, segments[0]))
            for k, part in enumerate(segments[1:], 2):
                out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": fields["WARC-Date"],
                                    "WARC-Target-URI": fields["WARC-Target-URI"], "WARC-Segment-Origin-ID": own, "WARC-Segment-Number": k,
                                    "WARC-Segment-Total-Length": len(block) if k == len(segments) else None}, part))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()).cast(pa.string())], ["value"])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write each row of ``page_id``, ``url`` and ``html`` as a WARC record to gzip files in a new folder.

    Of equal payloads of at least 1000 bytes the one with the largest ``page_id`` is
    the response.  A null page is an empty payload; a row with a null id or a repeated
    row of the response is a response as well.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    copies = (rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    known = rows.join(copies, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") < F.col("first"), F.col("first"))).drop("first")
    (known.mapInArrow(_records, "value string").write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parsed(segmented: bool):
    def parsed(batches):
        for batch in batches:
            for packed in batch["content"]:
                data, at, out = zlib.decompress(packed.as_py(), 31), 0, []
                while at < len(data):
                    head = data.index(END.encode(), at)
                    lines = data[at:head].decode().split("\r\n")
                    if not lines[0].startswith("WARC/"):
                        raise ValueError(f"no WARC record at byte {at}")
                    fields = dict(line.split(": ", 1) for line in lines[1:])
                    end = head + len(END) + int(fields["Content-Length"])
                    number = fields.get("WARC-Segment-Number")
                    if segmented == (number is not None):
                        whole = lambda name: int(fields[name]) if name in fields else None
                        out.append((fields["WARC-Type"], whole("X-Page-ID"), whole("X-Refers-To-Page-ID"),
                                    fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), whole("WARC-Segment-Number"),
                                    whole("WARC-Segment-Total-Length"), fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
                                    data[head + len(END):end]))
                    at = end + len(END)
                kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.binary()]
                names = [f.split()[0] for f in RECORD.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * len(kinds), kinds)], names)

    return parsed


def _reassembled(table: pa.Table) -> pa.Table:
    """One record from its segments."""
    rows = sorted(table.to_pylist(), key=lambda r: r["number"])
    block, total = b"".join(r["block"] for r in rows), rows[-1]["total"]
    if [r["number"] for r in rows] != list(range(1, len(rows) + 1)) or total != len(block):
        raise ValueError(f"{rows[0]['origin']}: {len(rows)} segments hold {len(block)} of {total} bytes")
    return pa.Table.from_pylist([rows[0] | {"block": block}], schema=table.schema)


def _body(message: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = message.partition(END.encode())
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def _payloads(batches):
    for batch in batches:
        bodies = pa.array([_body(x.as_py()) for x in batch["block"]], pa.binary())
        yield batch.set_column(batch.schema.get_field_index("block"), "block", bodies)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``kind``, ``page_id``, ``refers_to``, ``digest`` as recorded and ``payload`` of every page in the archives.

    Revisits have an empty payload.  Missing or overlapping segments are an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    parts = files.mapInArrow(_parsed(True), RECORD).groupBy("origin").applyInArrow(_reassembled, RECORD)
    records = files.mapInArrow(_parsed(False), RECORD).unionByName(parts).mapInArrow(_payloads, RECORD)
    return records.select("kind", "page_id", "refers_to", "digest", F.col("block").alias("payload"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives and list what each record holds or refers to."""
    path = f"{checkpoint_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    records = read_archives(spark, path).select(
        "kind", "page_id", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1"))
    held = records.where("kind = 'response'").select("page_id", F.col("bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"))
    first = held.groupBy(F.col("page_id").alias("refers_to")).agg(F.max(F.struct("payload_bytes", "payload_digest")).alias("full"))
    revisits = records.where("kind = 'revisit'").select("page_id", "refers_to").join(first, "refers_to", "left")
    return held.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select("page_id", "full.payload_bytes", "full.payload_digest", F.lit("revisit").alias("record_type"), "refers_to"))
