"""Writing WARC archives and salvaging records from damaged ones.

Archives are ordinary ``.warc.gz`` data: one gzip member per record. They are
written through Spark's text sink and read through its binary file source, so
they can lie in any store that Spark reaches. The text sink puts a separator
after each value; here that is an empty gzip member, which unpacks to nothing.

Pages with equal payloads are stored once: the page with the largest id becomes
a ``response`` record, the others ``revisit`` records that refer to it.

The reader checks every member, header, length and payload digest. After a
failed check it searches for the next gzip member or version line that is
valid, goes on from there, and reports the bytes in between as a gap. Of a
damaged member with several records, those before the damage are kept.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lineage import shared_checkpoint_dir

_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_EMPTY_MEMBER = _MEMBER + bytes(6) + b"\xff\x03" + bytes(9)
_ID = "urn:page:"

ENTRY_SCHEMA = (
    "kind string, archive string, offset long, length long, page_id long, url string, record_type string, "
    "refers_to long, payload_digest string, payload_bytes long, payload binary, problem string"
)
_FIELDS = [f.split()[0] for f in ENTRY_SCHEMA.split(", ")]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed WARC record. A revisit record has HTTP headers only; an
    extension field keeps the length of the payload it stands for."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields += [
            f"WARC-Refers-To: <{_ID}{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, path: str, least_bytes: int = 0, captured: datetime | None = None, records_per_file: int = 50_000
) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to new archives
    in the folder ``path``.

    A null html is an empty payload. Payloads of at least ``least_bytes`` are
    stored once each. Rows that share the largest id of their payload are all
    responses, as are rows without an id. An empty table writes no record.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("sha", F.unhex(F.sha1("payload")))
    holders = rows.groupBy(F.col("sha").alias("of")).agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
    holders = holders.where("n > 1").select("of", "holder")
    repeated = (F.octet_length("payload") >= least_bytes) & (F.col("page_id") < F.col("holder"))
    records = rows.join(holders, F.col("sha").eqNullSafe(F.col("of")), "left").select(
        "page_id", "url", "payload", F.when(repeated, F.col("holder")).alias("refers_to")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                members = []
                for row in batch.slice(at, 1000).to_pylist():
                    gz = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = record_bytes(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                    members.append(gz.compress(data) + gz.flush())
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    (
        records.mapInArrow(pack, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("lineSep", _EMPTY_MEMBER.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that starts at ``at`` and where it ends; ``ValueError`` if any
    check fails."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("header without end")
    fields = {}
    for line in data[at:end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("malformed header")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not re.fullmatch(r"\d{1,18}", length):
        raise ValueError("no content length")
    start, stop = end + 4, end + 4 + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block = data[start:stop]
    payload = block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else block
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and digest and digest != payload_digest(payload):
        raise ValueError("wrong payload digest")

    def page(field: str) -> int | None:
        found = re.fullmatch(rf"<{_ID}(-?\d+)>", fields.get(field, ""))
        return int(found[1]) if found else None

    size = fields.get("x-payload-length", "")
    return {
        "kind": "record",
        "page_id": page("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": page("warc-refers-to"),
        "payload_digest": digest or None,
        "payload_bytes": int(size) if size.isdigit() else len(payload),
        "payload": payload,
    }, stop + 4


def _records(data: bytes) -> Iterator[tuple[int, int, dict | str]]:
    """``(start, end, record or problem)`` for uncompressed data."""
    at = 0
    while at < len(data):
        try:
            record, end = _parse_record(data, at)
            yield at, end, record
        except ValueError as problem:
            # The next version line; if its record is bad too, the gap goes on.
            following = _VERSION.search(data, at + 1)
            end = following.start() if following else len(data)
            yield at, end, str(problem)
        at = end


def _unpacked(data: bytes, at: int, below: float = float("inf")) -> tuple[bytes, int]:
    """The text of the damaged member at ``at`` as far as it can be unpacked and
    is shorter than ``below`` bytes, and where its packed bytes end."""
    unpack, parts, size, step = zlib.decompressobj(31), [], 0, 1 << 16
    while step and at < len(data):
        trial = unpack.copy()
        try:
            part = trial.decompress(data[at : at + step])
        except zlib.error:
            part = None
        if part is None or size + len(part) >= below:
            step //= 2
            continue
        parts.append(part)
        unpack, size, at = trial, size + len(part), min(at + step, len(data))
    return b"".join(parts), at


def _before_damage(data: bytes, at: int, cut_off: bool) -> tuple[int, list[tuple[int, int, dict | str]]]:
    """What the damaged member at ``at`` holds up to its last sound record, and
    where that ends. The member's own checksum is lost, so unless the data just
    ends, a payload digest must show that the text was right up to there."""
    entries = list(_records(_unpacked(data, at)[0]))
    while entries:
        last = entries[-1][2]
        if isinstance(last, dict) and (cut_off or last["payload_digest"] and last["record_type"] != "revisit"):
            end = _unpacked(data, at, entries[-1][1])[1] + 1
            return end, [(at, end, what) for _, _, what in entries]
        entries.pop()
    return at, []


def salvage(data: bytes) -> Iterator[dict]:
    """Every sound record of an archive and every gap between them, in order.
    Offsets and lengths are bytes of ``data``, compressed or not. Records from a
    damaged member name the damage as their ``problem``."""
    gap: dict | None = None
    at = 0
    while at < len(data):
        found: list[tuple[int, int, dict | str]] = []
        if data.startswith(_MEMBER, at):
            unpack, cut_off = zlib.decompressobj(31), False
            try:
                # Piece by piece, so that no member copies the rest of the archive.
                text, step, fed = b"", 1 << 16, at
                while not unpack.eof and fed < len(data):
                    text += unpack.decompress(data[fed : fed + step])
                    fed += step
                if not unpack.eof:
                    cut_off = True
                    raise zlib.error("member without end")
                end = min(fed, len(data)) - len(unpack.unused_data)
                found = [(at, end, what) for _, _, what in _records(text)]
            except zlib.error as problem:
                damage = f"damaged member: {problem}"
                sound, found = _before_damage(data, at, cut_off)
                found = [(a, b, what | {"problem": damage} if isinstance(what, dict) else what) for a, b, what in found]
                end = _next_start(data, max(sound, at + 1))
                if sound < end:
                    found.append((sound, end, damage))
        elif _VERSION.match(data, at):
            try:
                record, end = _parse_record(data, at)
                found = [(at, end, record)]
            except ValueError as problem:
                end = _next_start(data, at + 1)
                found = [(at, end, str(problem))]
        else:
            end = _next_start(data, at + 1)
            found = [(at, end, "no member or version line")]
        for start, stop, what in found:
            if isinstance(what, dict):
                if gap:
                    yield gap
                    gap = None
                yield what | {"offset": start, "length": stop - start}
            elif gap and gap["offset"] + gap["length"] >= start:
                gap["length"] = stop - gap["offset"]
            else:
                if gap:
                    yield gap
                gap = {"kind": "gap", "offset": start, "length": stop - start, "problem": what}
        at = end
    if gap:
        yield gap


def _next_start(data: bytes, at: int) -> int:
    """The next place where a member or a record may begin."""
    member = data.find(_MEMBER, at)
    version = _VERSION.search(data, at, member if member >= 0 else len(data))
    return version.start() if version else member if member >= 0 else len(data)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records (``kind`` 'record') and quarantined byte gaps (``kind`` 'gap') of
    all archives in the folder ``path``. One archive is read by one task."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(batch.column(0), batch.column(1)):
                held: list[dict] = []
                for entry in salvage(data.as_py()):
                    held.append({f: entry.get(f) for f in _FIELDS} | {"archive": archive.as_py()})
                    if len(held) == 1000:
                        yield pa.RecordBatch.from_pylist(held, _ENTRY)
                        held = []
                if held:
                    yield pa.RecordBatch.from_pylist(held, _ENTRY)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(unpack, ENTRY_SCHEMA)


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
_ENTRY = pa.schema([(f.split()[0], _ARROW[f.split()[1]]) for f in ENTRY_SCHEMA.split(", ")])


def page_archives_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and return what the archives hold: payload length and
    digest, record type and, for repeated payloads, the page that keeps it."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    path = f"{shared_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(pages, path)
    return (
        read_archives(spark, path)
        .where("kind = 'record'")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
