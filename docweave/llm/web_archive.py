"""Conversion of legacy ARC archives to WARC, with repeated payloads as revisits.

ARC files have a version block and then records of one header line, whose
fields depend on the version, and as many bytes as it declares.  From these
come the identifiers, timestamps, types and digests that WARC asks for.  The
first capture of a payload is written in full; later ones refer to it.
"""

from __future__ import annotations

import hashlib
import io
import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.llm.common import stored
from docweave.session import ship_package

#: Number of header fields by archive version; the declared length is the last field.
FIELDS = {1: 5, 2: 10}
#: A line that may be a header: it begins with a URL's scheme, has a date and ends with a length.
HEADER = re.compile(rb"^[A-Za-z][A-Za-z0-9+.-]*:[^\n]* \d{8,14} [^\n]*\d\r?$", re.MULTILINE)
RECORD_END = "\r\n\r\n"
#: HTTP header that numbers captures, where the crawler wrote one.
NUMBER_HEADER = "X-Record-Number"
RECORDS = ("number long, url string, ip string, captured string, http boolean, payload_bytes long, payload_digest string, block binary")
BATCH_BYTES = 8 << 20


class ArcRecord(NamedTuple):
    url: str
    ip: str
    captured: str
    content_type: str
    block: bytes
    offset: int


def sha1(data: bytes) -> str:
    """SHA-1 as upper-case base32, as WARC digests are written."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def header_fields(line: bytes, counts: Iterable[int]) -> list[str] | None:
    """Fields of a header line that has one of the given numbers of them, or None if it is no header.

    They are split from the right, as URLs may hold spaces; these become ``%20``.
    """
    if HEADER.match(line):
        for count in counts:
            found = line.decode("utf-8", "replace").strip().rsplit(" ", count - 1)
            if len(found) == count and found[2].isdecimal() and found[-1].isdecimal():
                return [found[0].replace(" ", "%20"), *found[1:]]
    return None


def arc_records(content: bytes) -> Iterator[ArcRecord]:
    """Records of one archive after its version block.

    Where no header can be read, or its length goes beyond the end of the file,
    all bytes up to the next readable header are one record without a URL, so
    that nothing of a damaged archive is lost.
    """
    at, counts = 0, sorted(FIELDS.values(), reverse=True)
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):
            at += 1
            continue
        end = content.find(b"\n", at)
        head = header_fields(content[at:end], counts) if end >= 0 else None
        stop = end + 1 + int(head[-1]) if head else len(content) + 1
        if stop > len(content):
            later = (m.start() for m in HEADER.finditer(content, at + 1) if header_fields(m[0], counts))
            stop = next(later, len(content))
            yield ArcRecord("", "", "", "application/octet-stream", content[at:stop], at)
        elif head[0].startswith("filedesc:"):
            version = content[end + 1 : end + 2]
            counts = [FIELDS.get(int(version) if version.isdigit() else 1, FIELDS[1])]
        else:
            yield ArcRecord(*head[:4], content[end + 1 : stop], at)
        at = stop


def _header(head: bytes, name: str) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode():
            return value.strip().decode("latin-1")
    return None


def _parse(batches: Iterator[pa.RecordBatch], with_block: bool) -> Iterator[pa.RecordBatch]:
    names = ["number", "url", "ip", "captured", "http", "payload_bytes", "payload_digest", "block"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]

    def out(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for name, content in zip(batch.column("name").to_pylist(), batch.column("content")):
            rows, held = [], 0
            for r in arc_records(content.as_py() or b""):
                http = r.url.startswith("http") and r.block.startswith(b"HTTP/")
                head, _, payload = r.block.partition(b"\r\n\r\n") if http else (b"", b"", r.block)
                number = _header(head, NUMBER_HEADER) or ""
                own = int(number) if number.lstrip("-").isdigit() else int.from_bytes(
                    hashlib.sha1(f"{name} {r.offset}".encode()).digest()[:8], "big") >> 1
                rows.append((own, r.url, r.ip, r.captured, http, len(payload), sha1(payload), r.block if with_block else None))
                held += len(r.block)
                if held > BATCH_BYTES:
                    yield out(rows)
                    rows, held = [], 0
            if rows:
                yield out(rows)


def record_id(number: int) -> str:
    """The same identifier for a capture in every conversion."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(number))}>"


def warc_record(number: int, url: str, ip: str, captured: str, http: bool, digest: str, block: bytes, refers_to: int | None,
                payload_bytes: int) -> bytes:
    """One WARC record without its closing empty lines; a revisit keeps the HTTP headers only."""
    kind = "resource" if not url else "response" if refers_to is None else "revisit"
    if kind == "revisit":
        block = block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n" if http else b""
    d = (captured + "19700101000000"[len(captured):])[:14]
    lines = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id(number)}",
        f"WARC-Date: {d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:]}Z", f"WARC-Target-URI: {url or 'urn:damaged'}",
        f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{sha1(block)}",
        f"Content-Type: {'application/http;msgtype=response' if http else 'application/octet-stream'}",
        f"X-Number: {number}", f"X-Payload-Length: {payload_bytes}", f"Content-Length: {len(block)}"]
    if ip:
        lines.insert(5, f"WARC-IP-Address: {ip}")
    if refers_to is not None:
        lines[5:5] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                      f"WARC-Refers-To: {record_id(refers_to)}", f"X-Refers-To-Number: {refers_to}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, size):
            rows = batch.slice(at, size).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([
                warc_record(r["number"], r["url"], r["ip"], r["captured"], r["http"], r["payload_digest"], r["block"], r["refers_to"],
                            r["payload_bytes"]) for r in rows], pa.binary())], ["record"])


def convert_archives(archives: DataFrame, path: str, smallest: int = 0) -> None:
    """Write the captures of ARC files as gzip-compressed WARC files under ``path``.

    ``archives`` has one row per file: ``name`` and ``content`` (null is
    empty).  Of captures with equal payloads of at least ``smallest`` bytes the
    first, by time and then number, is a ``response`` and the others are
    ``revisit`` records that refer to it; smaller payloads are all written in
    full.  Numbers come from the ``X-Record-Number`` HTTP header, or else from
    the file's name and the place in it.
    """
    ship_package(archives.sparkSession)
    files = archives.select("name", "content")
    seen = files.mapInArrow(lambda b: _parse(b, False), RECORDS).where((F.col("payload_bytes") >= smallest) & (F.col("url") != "")).select(
        "number", "captured", "payload_digest")
    seen = stored(seen, "captures")
    first = stored(
        seen.groupBy("payload_digest").agg(F.min(F.struct("captured", "number"))["number"].alias("refers_to"), F.count("*").alias("n"))
        .where("n > 1").select("payload_digest", "refers_to"), "first-captures")
    again = stored(seen.join(first, "payload_digest").where("number <> refers_to").select("number", "refers_to"), "revisits")
    records = files.mapInArrow(lambda b: _parse(b, True), RECORDS).join(again, "number", "left")
    records.mapInArrow(_write, "record binary").select(F.col("record").cast("string")).write.text(
        path, compression="gzip", lineSep=RECORD_END)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            rows, file = [], gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))
            while line := file.readline():
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"no WARC record where one must begin: {line[:80]!r}")
                fields = {}
                while (line := file.readline()).strip():
                    key, _, value = line.decode("utf-8").partition(":")
                    fields[key] = value.strip()
                block = file.read(int(fields["Content-Length"]))
                if f"sha1:{sha1(block)}" != fields["WARC-Block-Digest"]:
                    raise ValueError(f"block digest differs in {fields['WARC-Record-ID']}")
                refers = fields.get("X-Refers-To-Number")
                rows.append((int(fields["X-Number"]), fields["WARC-Target-URI"], int(fields["X-Payload-Length"]),
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"], int(refers) if refers else None))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["number", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Headers of all records of converted archives; every block is read by its length and its digest is checked."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(
        _read, "number long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")
