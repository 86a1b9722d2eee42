"""Write web archives and read them back, damaged ones included.

The writer turns rows into WARC records; a payload that was already archived
becomes a revisit of its first record.  The salvage reader checks every record
(version line, header, length, terminator, payload digest).  Where a check fails
it searches for the next place that begins a sound record, a version line or a
gzip member, goes on from there, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.scratch import store

GZIP = b"\x1f\x8b\x08"
BEGIN = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
#: A header ends with an empty line; where another record begins before that, it has no end.
HEADER_END = re.compile(rb"\r\n(?:\r\n|WARC/1\.[01]\r\n)")
ID = "urn:record:"
#: Archives are cut at the number of average records that fills this many bytes.
ARCHIVE_BYTES = 128 << 20

RECORD = ("archive string, offset bigint, length bigint, problem string, record_type string, record_id string, "
          "target_uri string, payload_bytes bigint, payload_digest string, refers_to string, payload binary")
FIELDS = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string()),
                    ("record_type", pa.string()), ("record_id", pa.string()), ("target_uri", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                    ("payload", pa.binary())])


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string or binary column in upper-case base32, as archives name it."""
    digest = F.sha1(payload)
    # Five hexadecimal digits are four base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(rows: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
               archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Archive ``record_id, target_uri, payload`` (text; NULL is empty) as WARC 1.1 files in ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest id is written whole and the others refer to it.  Archives hold
    about ``archive_bytes`` bytes at most, as a reading task takes one whole.
    """
    body = F.coalesce(F.col("payload"), F.lit(""))
    full = rows.select("record_id", "target_uri", body.alias("body"), base32_sha1(body).alias("digest"),
                       F.octet_length(body).alias("size"))
    # Only payloads that occur twice matter; the table's size decides how it is joined.
    firsts = store(full.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
                   .agg(F.min("record_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                   "repeated_payloads")
    marked = full.join(firsts, "digest", "left").withColumn(
        "again", F.coalesce(F.col("first") != F.col("record_id"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("again"), "").otherwise(F.col("body")))
    uri = F.regexp_replace(F.col("target_uri"), r"[\s\x00-\x1f]", "%20")
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID}"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("again"), F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                  f"WARC-Refers-To: <{ID}"), F.col("first").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    mean = rows.agg(F.avg(F.octet_length(F.coalesce("payload", F.lit(""))))).first()[0] or 0
    records = max(1, int(archive_bytes / (mean + 500)))                # a header has about 500 bytes
    # The text sink ends each row with the two line ends that close a record.
    (marked.withColumn("block", block).select(F.concat(header, F.lit("\r\n\r\n"), F.col("block")).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records).text(path))


def _member(data: memoryview, at: int) -> tuple[bytes, int] | None:
    """The content of the gzip member at ``at`` and the offset after it, if it is sound."""
    inflate, parts, step = zlib.decompressobj(31), [], 1 << 16
    try:
        for i in range(at, len(data), step):
            parts.append(inflate.decompress(data[i:i + step]))
            if inflate.eof:
                return b"".join(parts), min(i + step, len(data)) - len(inflate.unused_data)
    except zlib.error:
        pass
    return None


def _record(data: bytes, at: int) -> tuple[dict, int] | str:
    """The record at ``at`` and the offset after it, or what is wrong with it."""
    if not data.startswith(b"WARC/1.", at):
        return "no version line"
    closing = HEADER_END.search(data, at)
    if not closing or closing[0] != b"\r\n\r\n":
        return "no end of header"
    end = closing.start()
    lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, found, v in (line.partition(":") for line in lines) if found}
    size = head.get("content-length", "")
    if not re.fullmatch("[0-9]{1,15}", size) or "warc-type" not in head:
        return "no length or type"
    begin, after = end + 4, end + 4 + int(size)
    if data[after:after + 4] != b"\r\n\r\n":
        return "length does not lead to the end of the record"
    block, kind = data[begin:after], head["warc-type"].lower()
    payload, whole = block, len(block)
    if "application/http" in head.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?i)\r\ncontent-length:\s*([0-9]{1,15})", http)
        whole = int(stated[1]) if kind == "revisit" and stated else len(payload)
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind != "revisit":
        own = b32encode(hashlib.sha1(payload).digest()).decode()
        if digest and len(digest) == 32 and digest != own:
            return "payload does not match its digest"
        digest = digest or own
    name = lambda key: head[key].strip("<>").removeprefix(ID) if key in head else None
    return {"record_type": kind, "record_id": name("warc-record-id"), "target_uri": head.get("warc-target-uri"),
            "payload_bytes": whole, "payload_digest": digest, "refers_to": name("warc-refers-to"),
            "payload": payload}, after + 4


def salvage(data: bytes) -> Iterator[dict]:
    """Records of an archive in order, and a row with a ``problem`` for each gap between them."""
    view, at, lost, problem = memoryview(data), 0, None, None
    while at < len(data):
        found: list[dict] = []
        if data.startswith(GZIP, at):
            member, why = _member(view, at), "damaged gzip member"
            if member:
                found, after = list(salvage(member[0])), member[1]
                if all(r.get("problem") for r in found):
                    member, why = None, "no sound record in gzip member"
            sound = member is not None
        else:
            one = _record(data, at)
            sound, why = not isinstance(one, str), one
            if sound:
                found, after = [one[0]], one[1]
        if sound:
            if lost is not None:
                yield {"offset": lost, "length": at - lost, "problem": problem}
                lost = None
            for record in found:
                yield record | {"offset": at, "length": after - at}
            at = after
        else:
            if lost is None:
                lost, problem = at, why
            following = BEGIN.search(data, at + 1)
            at = following.start() if following else len(data)
    if lost is not None:
        yield {"offset": lost, "length": len(data) - lost, "problem": problem}


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record under ``path``, and every gap as a row that has a ``problem`` instead.

    Plain archives and archives of gzip members are told apart by their content.
    Offsets count the archive's bytes; records of one gzip member share its
    offset.  One task reads an archive whole, so an archive must fit in its
    memory; the writer's ``archive_bytes`` sees to that.  Without
    ``payloads`` the column ``payload`` is NULL and records are still checked.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    if not payloads:
                        row.pop("payload", None)
                    rows.append(row | {"archive": name.as_py()})
                    held += len(row.get("payload") or b"") + 200
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, FIELDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, FIELDS)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(read, RECORD)
