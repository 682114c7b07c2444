"""Conversion of legacy ARC archives to WARC files, and reading WARC files back.

ARC files name their version in a first block and then hold records of one header line and
as many bytes as it declares. Each becomes a WARC record with an identifier, date, type and
digest made from what the ARC record says. Equal payloads are stored once: further records
are revisits that refer to the one that keeps the payload.

WARC files are written by Spark's text writer, whose line separator ends each record, so
they go wherever Spark can write. A file is one gzip stream.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields of the two ARC versions, in order.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
RECORD_END = "\r\n\r\n"
LEAST_REVISITED = 1000
RECORDS_PER_FILE = 20_000
FIRST_DATE = "19700101000000"

CONVERTED = ("record_id string, record_type string, target_uri string, ip string, date string, content_type string, "
             "truncated boolean, http_header binary, payload binary, payload_digest string, headers map<string,string>")
READ = ("record_id string, record_type string, target_uri string, date string, refers_to string, payload binary, "
        "payload_bytes long, payload_digest string, intact boolean, headers map<string,string>")


def _warc_date(digits: str) -> str | None:
    """ISO time of an ARC date; dates cut short mean their first moment."""
    if not re.fullmatch(r"\d{4,14}", digits):
        return None
    full = digits + "00000101000000"[len(digits):]
    try:
        return datetime.strptime(full, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def unzipped(content: bytes) -> bytes:
    """The text of a gzipped archive, whose records may be gzip members of their own; other content as it is.

    Content that is cut off or damaged is returned as far as it can be read.
    """
    parts, rest = [], content
    while rest.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(wbits=31)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data
    return b"".join(parts) if parts else content


def parse_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Records of one ARC file: offset, header fields and block, the version block first.

    A line that is no header of the file's version is skipped. A block that ends before its
    declared length is returned as far as it goes. Offsets in a gzipped file are those of its text.
    """
    content, at, version = unzipped(content), 0, 1
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        line = content[at:end].decode("utf-8", "replace").rstrip("\r")
        fields = ARC_FIELDS[version]
        if line.startswith("filedesc:"):
            # The version stands at the start of the block that this line declares.
            named = re.match(rb"(\d+)", content[end + 1:end + 12])
            version = 2 if named and int(named[1]) >= 2 else 1
            fields = ARC_FIELDS[version]
        values = line.rsplit(" ", len(fields) - 1)  # a URL may hold spaces
        if len(values) == len(fields) and re.fullmatch(r"\d+", values[-1]):
            start = end + 1
            stop = start + int(values[-1])
            yield at, dict(zip(fields, values)), content[start:stop]
            at = stop + 1
        else:
            at = end + 1


def split_http(block: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Header bytes (with the blank line), header fields by lower-case name, and body."""
    found = re.search(rb"\r?\n\r?\n", block)
    end = found.end() if found else len(block)
    fields = {}
    for line in block[:end].decode("utf-8", "replace").splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return block[:end], fields, block[end:]


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def convert_archives(archives: DataFrame) -> DataFrame:
    """The WARC records that ARC files stand for.

    ``archives`` has the columns path (unique) and content, as Spark's binaryFile source
    gives them; others are ignored. Returns one row per ARC record, see CONVERTED. A version
    block becomes a warcinfo record, an HTTP answer a response and anything else a resource.
    Identifiers derive from path and offset, so a rerun gives the same. Missing or empty
    content holds no records.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size, first_date = [], 0, None
                for offset, arc, block in parse_arc(content.as_py() or b""):
                    date = _warc_date(arc["date"])
                    first_date = first_date or date
                    header, headers, payload, kind = b"", {}, block, "resource"
                    if arc["url"].startswith("filedesc:"):
                        kind = "warcinfo"
                    elif block.startswith(b"HTTP/"):
                        kind = "response"
                        header, headers, payload = split_http(block)
                    rows.append({
                        "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.as_py()}#{offset}')}",
                        "record_type": kind, "target_uri": arc["url"], "ip": arc["ip"],
                        "date": date or first_date or _warc_date(FIRST_DATE), "content_type": arc["content_type"],
                        "truncated": len(block) < int(arc["length"]), "http_header": header, "payload": payload,
                        "payload_digest": _digest(payload), "headers": list(headers.items())})
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=CONVERTED_ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=CONVERTED_ARROW)
    return archives.select("path", "content").mapInArrow(convert, CONVERTED)


_TEXT_MAP = pa.map_(pa.string(), pa.string())
CONVERTED_ARROW = pa.schema([
    *((n, pa.string()) for n in ("record_id", "record_type", "target_uri", "ip", "date", "content_type")),
    ("truncated", pa.bool_()), ("http_header", pa.binary()), ("payload", pa.binary()),
    ("payload_digest", pa.string()), ("headers", _TEXT_MAP)])
READ_ARROW = pa.schema([
    *((n, pa.string()) for n in ("record_id", "record_type", "target_uri", "date", "refers_to")),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("intact", pa.bool_()), ("headers", _TEXT_MAP)])


def mark_revisits(records: DataFrame, priority: Column, least_bytes: int = LEAST_REVISITED) -> DataFrame:
    """Turn responses whose payload another one keeps into revisits: adds refers_to.

    Of responses with equal payloads of at least ``least_bytes`` bytes, the one with the
    greatest ``priority`` stays a response (a missing one is smallest; then the greatest
    identifier).
    """
    ranked = records.withColumn("priority", priority)
    long_ = (F.col("record_type") == "response") & (F.octet_length("payload") >= least_bytes)
    kept = (ranked.where(long_).groupBy("payload_digest")
            .agg(F.max(F.struct("priority", "record_id")).alias("kept"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("payload_digest", F.col("kept.record_id").alias("kept_id")))
    again = long_ & F.col("kept_id").isNotNull() & (F.col("kept_id") != F.col("record_id"))
    return (ranked.join(kept, "payload_digest", "left")
            .withColumn("refers_to", F.when(again, F.col("kept_id")))
            .withColumn("record_type", F.when(again, F.lit("revisit")).otherwise(F.col("record_type")))
            .drop("priority", "kept_id"))


def write_warc(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write records, as ``mark_revisits`` returns them, to WARC files in the new folder ``path``."""
    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    kind = F.col("record_type")
    block_type = (F.when(kind.isin("response", "revisit"), F.lit("application/http; msgtype=response"))
                  .when(kind == "warcinfo", F.lit("text/plain")).otherwise(F.col("content_type")))
    payload = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    block = F.concat("http_header", payload)
    header = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", kind),
        field("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        field("WARC-Date", F.col("date")), field("WARC-Target-URI", F.when(kind != "warcinfo", F.col("target_uri"))),
        field("WARC-IP-Address", F.when(kind != "warcinfo", F.col("ip"))),
        field("WARC-Payload-Digest", F.col("payload_digest")),
        # An extension field: a revisit names the length of the payload that it leaves out.
        field("WARC-Payload-Length", F.octet_length("payload").cast("string")),
        field("WARC-Truncated", F.when(F.col("truncated"), F.lit("unspecified"))),
        field("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to"), F.lit(">"))),
        field("WARC-Profile", F.when(kind == "revisit", F.lit(
            "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        field("Content-Type", block_type), field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    (records.select(F.concat(header.cast("binary"), block).cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of one WARC stream: header fields by lower-case name, and block."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        fields = {}
        while (line := stream.readline().decode("utf-8", "replace").rstrip("\r\n")):
            name, _, value = line.partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder, plain or gzip, see READ.

    ``intact`` says whether a record's payload has the length and digest that it declares;
    it is NULL for revisits, whose payload is another record's.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = io.BytesIO(content.as_py())
                zipped = raw.getbuffer()[:2] == b"\x1f\x8b"
                rows, size = [], 0
                for warc, block in parse_warc(gzip.GzipFile(fileobj=raw) if zipped else raw):
                    kind, headers, payload = warc.get("warc-type"), {}, block
                    if kind in ("response", "revisit"):
                        _, headers, payload = split_http(block)
                    digest, length = warc.get("warc-payload-digest"), warc.get("warc-payload-length")
                    intact = None if kind == "revisit" else (
                        digest in (None, _digest(payload)) and length in (None, str(len(payload))))
                    refers_to = warc.get("warc-refers-to")
                    rows.append({
                        "record_id": warc.get("warc-record-id", "").strip("<>"), "record_type": kind,
                        "target_uri": warc.get("warc-target-uri"), "date": warc.get("warc-date"),
                        "refers_to": refers_to and refers_to.strip("<>"), "payload": payload,
                        "payload_bytes": int(length) if length else len(payload),
                        "payload_digest": digest and base64.b32decode(digest.partition(":")[2]).hex(),
                        "intact": intact, "headers": list(headers.items())})
                    size += len(block)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=READ_ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=READ_ARROW)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read, READ)
