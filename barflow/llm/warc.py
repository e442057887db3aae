"""Writing web pages to WARC archives, and reading archives back even where they are damaged.

Every record is a gzip member of its own. The reader checks each record's length and digests. After a failed check it
searches for the next member or version line that begins a valid record, goes on from there, and reports the bytes that
it had to skip.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barflow.llm.tables import lookup
from barflow.session import cut_lineage

GZIP_START = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_START = re.compile(re.escape(GZIP_START) + rb"|" + VERSION.pattern)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(
    page_id: object, url: str | None, payload: bytes, refers_to: object = None, date: str = "1970-01-01T00:00:00Z"
) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7F]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    fields |= {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes) -> bytes:
    """The record as a gzip member. It ends in the top byte of its length, which is 0 below 16 MB; an empty member
    follows a longer one, so that the last byte is always 0."""
    member = zlib.compress(record, level=6, wbits=31)
    return member if len(record) < 1 << 24 else member + zlib.compress(b"", wbits=31)


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; a null html is an empty payload.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest page_id is stored in full
    and the others refer to it. Spark's text writer stores the members, on any file system that Spark can write to: each
    goes without its last byte, 0, which is the line separator.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("payload_key", F.sha2("html", 256))
    long_enough = rows.filter(F.octet_length("html") >= min_revisit_bytes)
    repeated = long_enough.groupBy("payload_key").agg(F.count("*").alias("n_rows"), F.min("page_id").alias("first"))
    rows = lookup(rows, cut_lineage(repeated.filter("n_rows > 1")), "payload_key", how="left")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))

    @F.arrow_udf("binary")
    def member(page_ids: pa.Array, urls: pa.Array, html: pa.Array, first: pa.Array) -> pa.Array:
        members = []
        for page_id, url, payload, refers_to in zip(page_ids, urls, html, first):
            record = warc_record(page_id.as_py(), url.as_py(), payload.as_py().encode(), refers_to.as_py())
            members.append(gzip_member(record)[:-1])
        return pa.array(members, pa.binary())

    members = rows.select(member("page_id", "url", "html", refers_to).cast("string").alias("value"))
    members.write.option("lineSep", "\x00").text(path)


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record that begins at ``start`` and the place after it. Raises ValueError if it fails a check."""
    if not VERSION.match(data, start):
        raise ValueError("no version line")
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        raise ValueError("header without end")
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = head_end + 4 + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("wrong length")
    block = data[head_end + 4 : end]
    if fields.get("warc-block-digest", "sha1:").removeprefix("sha1:") not in ("", sha1_base32(block)):
        raise ValueError("wrong block digest")
    http, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:] if b": " in line)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = len(payload)
    if fields.get("warc-type") == "revisit":
        payload, size = None, int(http[b"content-length"]) if http.get(b"content-length", b"").isdigit() else None
    elif digest not in (None, sha1_base32(payload)):
        raise ValueError("wrong payload digest")
    record = {"record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri")}
    page = lambda field: (re.findall(r"^<urn:page:(.+)>$", fields.get(field, "")) or [None])[0]
    record |= {"record_id": page("warc-record-id"), "refers_to": page("warc-refers-to")}
    return record | {"payload_digest": digest, "payload_bytes": size, "payload": payload}, end + 4


def unzip_member(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """What the gzip member that begins at ``start`` holds, the place after it, and what is wrong with it, if anything."""
    unzip, content, at = zlib.decompressobj(wbits=31), [], start
    while not unzip.eof:
        if at >= len(data):
            return b"".join(content), at, "member without end"
        before = unzip.copy()
        try:
            content.append(unzip.decompress(data[at : at + (1 << 16)]))
        except zlib.error:
            # The failed piece again, byte by byte, for all that stands before the damage.
            with suppress(zlib.error):
                while at < len(data):
                    content.append(before.decompress(data[at : at + 1]))
                    at += 1
            return b"".join(content), at, "damaged member"
        at = min(at + (1 << 16), len(data))
    return b"".join(content), at - len(unzip.unused_data), None


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and a row with ``problem`` for every stretch of bytes between them.

    Of a damaged gzip member, the records before the damage are kept. Records and gaps in a member have its place.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(GZIP_START, at):
                content, after, damage = unzip_member(data, at)
                rows = [{**row, "offset": at, "length": after - at} for row in salvage(content)]
                if damage:
                    # A record that fills a damaged member is damaged with it.
                    if len(rows) > 1 or damage != "damaged member":
                        yield from (row for row in rows if "problem" not in row)
                    raise ValueError(damage)
            else:
                record, after = parse_record(data, at)
                rows = [record | {"offset": at, "length": after - at}]
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            found = RECORD_START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield from rows
        at = after
    if gap is not None:
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of all archives under ``path``, compressed or not, and the gaps between them.

    A row with a ``problem`` is a gap: ``length`` bytes at ``offset`` of ``file`` that belong to no valid record. All
    other rows are records. An archive is read as a whole by one task, so archives should stay under 1 GB, as usual.
    """
    fields = [("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("problem", pa.string())]
    fields += [(name, pa.string()) for name in ("record_type", "record_id", "refers_to", "url", "payload_digest")]
    fields += [("payload_bytes", pa.int64())] + [("payload", pa.binary())] * with_payload
    schema = pa.schema(fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"file": name.as_py()} | row)
                    held += row["length"]
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, ", ".join(f"{name} {kinds[kind]}" for name, kind in fields))
