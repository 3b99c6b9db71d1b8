"""Converting legacy ARC web archives to WARC, with repeated payloads as revisits.

An ARC archive starts with a version block that names its format version.
Version 1 has five fields in the header line of a capture, version 2 has ten;
both end with the length of what follows.  The converter reads header lines
and declared lengths, and makes up what WARC asks for and ARC lacks: record
identifiers, ISO timestamps, record types and digests.

Archives are written one per task under a name no other attempt uses; the
list of finished files is a table of its own, and only listed files are read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.llm.common import stage, tables_of
from gleaner.session import new_run_dir, ship_package

#: Header fields of a capture, by ARC version; the length is always last.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}

#: Equal payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class Capture(NamedTuple):
    url: str
    ip: str
    date: str
    content_type: str
    block: bytes


def arc_captures(archive: bytes) -> Iterator[Capture]:
    """The captures of an ARC archive, its version block first.

    Lengths count bytes after the header line; a line break separates records.
    A header with too few fields or a length beyond the end raises ValueError.
    """
    at, fields = 0, None
    while at < len(archive):
        if archive[at:at + 1] == b"\n":
            at += 1
            continue
        end = archive.find(b"\n", at)
        line = archive[at:end if end >= 0 else len(archive)].decode("utf-8", "replace").rstrip("\r")
        # The first header always has the short form; it says which form follows.
        names = fields or (ARC_FIELDS["1"] if line.count(" ") < 9 else ARC_FIELDS["2"])
        values = line.rsplit(" ", len(names) - 1)
        if end < 0 or len(values) < len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header line: {line[:200]!r}")
        length = int(values[-1])
        block = archive[end + 1:end + 1 + length]
        if len(block) < length:
            raise ValueError(f"ARC record is cut short: {line[:200]!r}")
        head = dict(zip(names, values, strict=True))
        if fields is None:
            fields = ARC_FIELDS.get(block[:1].decode("latin-1"), ARC_FIELDS["1"])
        yield Capture(head["url"], head["ip"], head["date"], head["content_type"], block)
        at = end + 1 + length


def record_type(url: str) -> str:
    """The WARC type a capture becomes, by the scheme of its address."""
    scheme = url.split(":", 1)[0].lower()
    return {"filedesc": "warcinfo", "http": "response", "https": "response"}.get(scheme, "resource")


def warc_date(date: str) -> str:
    """An ARC date (up to 14 digits, missing ones at their least) as ISO 8601."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def payload_of(capture: Capture) -> tuple[bytes, bytes]:
    """(protocol headers with their blank line, payload) of a capture."""
    if record_type(capture.url) != "response" or not capture.block.startswith(b"HTTP/"):
        return b"", capture.block
    head, gap, body = capture.block.partition(b"\r\n\r\n")
    return head + gap, body


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(capture: Capture, key: int | None, place: int, refers_to: tuple[int, int] | None) -> bytes:
    """The capture at a place of an archive as a WARC record; with ``refers_to``
    (key, place), as a revisit of that record."""
    head, payload = payload_of(capture)
    kind = "revisit" if refers_to is not None else record_type(capture.url)
    block = head if kind == "revisit" else capture.block
    digest = _sha1(payload)
    lines = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", _record_id(key, place, digest)),
        ("WARC-Date", warc_date(capture.date)),
        ("WARC-Target-URI", capture.url),
        ("WARC-IP-Address", capture.ip),
        ("WARC-Payload-Digest", digest),
        ("WARC-Block-Digest", _sha1(block)),
        ("X-Payload-Length", str(len(payload))),
    ]
    if key is not None:
        lines.append(("X-Record-Key", str(key)))
    if kind == "revisit":
        lines += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(*refers_to, digest)),
                  ("X-Refers-To-Key", str(refers_to[0]))]
    lines += [("Content-Type", _block_type(capture, kind, head)), ("Content-Length", str(len(block)))]
    text = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    return text.encode() + block + b"\r\n\r\n"


def _record_id(key: int | None, place: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{key}/{place}/{digest}').urn}>"


def _block_type(capture: Capture, kind: str, head: bytes) -> str:
    if head:
        return "application/http; msgtype=response"
    return "application/warc-fields" if kind == "warcinfo" else capture.content_type


def warc_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers by lower-case name, block) of each record of an open WARC archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:100]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def _captures(archive: bytes | None) -> Iterator[Capture]:
    return (c for c in arc_captures(archive or b"") if record_type(c.url) != "warcinfo")


def revisits(archives: DataFrame) -> DataFrame:
    """(key, revisits) of archives with captures whose payload another record holds.

    ``revisits`` lists place and digest of each such capture, and key and place
    of the record it refers to.  Of equal payloads of ``LEAST_REVISIT_BYTES`` or
    more, the one with the largest key is kept, and in its archive the last.
    Rows without a key are neither kept for others nor replaced.
    """
    def digests(batches):
        for batch in tables_of(batches):
            rows = []
            for key, archive in zip(batch.column("key").to_pylist(), batch.column("archive").to_pylist(), strict=True):
                for place, capture in enumerate(_captures(archive)):
                    payload = payload_of(capture)[1]
                    rows.append((key, place, hashlib.sha1(payload).digest(), len(payload)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.binary(), pa.int64()))], ["key", "place", "digest", "length"])

    long = (archives.where("key IS NOT NULL").mapInArrow(digests, "key long, place long, digest binary, length long")
            .where(F.col("length") >= LEAST_REVISIT_BYTES))
    long = stage(long, "payload-digests")
    last = long.groupBy("digest").agg(F.max(F.struct("key", "place")).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (long.join(last, "digest").where("key <> kept.key OR place <> kept.place").groupBy("key")
            .agg(F.collect_list(F.struct("place", "digest", F.col("kept.key").alias("to_key"),
                                         F.col("kept.place").alias("to_place"))).alias("revisits")))


def write_warc(archives: DataFrame) -> DataFrame:
    """Convert ARC archives (key, archive) to gzipped WARC files; returns their list.

    Columns of the result: path, records.  An archive of several captures
    gives several records under one key.  A null archive has no captures.
    """
    spark = archives.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "warc")

    def convert(batches):
        from pyarrow import fs
        filesystem, base = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder}")
        filesystem.create_dir(base, recursive=True)
        name, written = f"{uuid.uuid4().hex}.warc.gz", 0
        with filesystem.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in tables_of(batches):
                for key, archive, again in zip(*(batch.column(c).to_pylist() for c in ("key", "archive", "revisits")),
                                               strict=True):
                    # With the digest, as archives may share a key.
                    held = {(r["place"], r["digest"]): (r["to_key"], r["to_place"]) for r in again or ()}
                    for place, capture in enumerate(_captures(archive)):
                        to = held and held.get((place, hashlib.sha1(payload_of(capture)[1]).digest())) or None
                        out.write(gzip.compress(warc_record(capture, key, place, to), 1))
                        written += 1
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([written])], ["path", "records"])

    same = revisits(archives)
    return stage(archives.select("key", "archive").join(same, "key", "left")
                 .mapInArrow(convert, "path string, records long").where("records > 0"), "warc-files")


def read_warc(files: DataFrame) -> DataFrame:
    """One row per record of the listed WARC files.

    Columns: key, payload_bytes, payload_digest (hex SHA-1), record_type,
    refers_to (key), url, date.  Payloads present in the archive are hashed
    anew; a mismatch with the record's own digest raises ValueError.
    """
    def parse(batches):
        from pyarrow import fs
        for batch in batches:
            for path in batch.column("path").to_pylist():
                filesystem, base = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
                with filesystem.open_input_stream(base, compression=None, buffer_size=1 << 20) as raw:
                    rows = []
                    for headers, block in warc_records(io.BufferedReader(gzip.GzipFile(fileobj=raw))):
                        rows.append(_row(headers, block))
                        if len(rows) == 5000:
                            yield _arrow(rows)
                            rows = []
                    yield _arrow(rows)

    spread = files.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(parse, ", ".join(f"{n} {t}" for n, t, _ in _COLUMNS))


_COLUMNS = [("key", "long", pa.int64()), ("payload_bytes", "long", pa.int64()), ("payload_digest", "string", pa.string()),
            ("record_type", "string", pa.string()), ("refers_to", "long", pa.int64()), ("url", "string", pa.string()),
            ("date", "string", pa.string())]


def _arrow(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, _, t) in enumerate(_COLUMNS)],
                                      [n for n, _, _ in _COLUMNS])


def _row(headers: dict[str, str], block: bytes) -> tuple:
    size, kind = int(headers["x-payload-length"]), headers["warc-type"]
    digest = headers["warc-payload-digest"]
    if kind != "revisit" and _sha1(block[len(block) - size:]) != digest:
        raise ValueError(f"payload of {headers['warc-record-id']} doesn't match its digest")
    key, to = headers.get("x-record-key"), headers.get("x-refers-to-key")
    return (key and int(key), size, base64.b32decode(digest[5:]).hex(), kind, to and int(to),
            headers["warc-target-uri"], headers["warc-date"])
