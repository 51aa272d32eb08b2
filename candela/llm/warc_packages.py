"""Web archives in ZIP packages: WARC records that are read in place.

A package holds its WARC file and the index of it as stored (uncompressed) ZIP
members; each record is a gzip member of its own. A reader therefore needs only
the ZIP directory at the package's end and the index to fetch any record by a
range read, and a package of any size is shared out over many tasks.
"""

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.operators.joins import broadcast_if_small
from candela.operators.worker_code import ship_package_code
from candela.storage import run_folder, stage

#: Most tasks that read packages; each then reads several runs of records.
READ_TASKS = 20_000

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 256_000_000
READ_BYTES = 8_000_000
ID_PREFIX = "urn:page:"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# ---- writing ----------------------------------------------------------------------


def warc_record(page_id, url: str | None, payload: bytes, refers_to=None, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A response record, or a revisit of the page ``refers_to``, without its payload."""
    revisit = refers_to is not None
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{ID_PREFIX}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else ""),
        ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"),
        ("X-Payload-Length", str(len(payload))),
        ("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>" if revisit else ""),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write this task's records, a new package after every ``PACKAGE_BYTES``; yields the packages' paths.

    Names are unique to the attempt, so a repeated task never touches a package
    that another attempt has reported.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    records = (
        warc_record(*(batch.column(k)[i].as_py() for k in range(4))) for batch in batches for i in range(batch.num_rows)
    )
    record = next(records, None)
    while record is not None:
        name, at, index = f"{uuid.uuid4().hex}.wacz", 0, []
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                while record is not None and at < PACKAGE_BYTES:
                    packed = gzip.compress(record, 3, mtime=0)
                    data.write(packed)
                    index.append(json.dumps({"offset": at, "length": len(packed)}))
                    at += len(packed)
                    record = next(records, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], names=["path"])


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per page (``page_id, url, html``) under ``folder``; returns the packages' ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest id is a response and the others revisit it; smaller payloads are
    always responses. A null page is empty; a page without an id is a response.
    Repeated rows of the page that others refer to are responses each. ``folder``
    must be storage that all executors share.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (
        rows.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    # Few enough repeats are sent to the pages, so that the payloads stay where they are.
    copies = broadcast_if_small(stage(pages.sparkSession, copies, run_folder(pages.sparkSession, "repeated_payloads")))
    refers_to = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    records = rows.join(copies, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    ship_package_code()
    written = records.mapInArrow(lambda batches: _write(folder, batches), "path string")
    return stage(pages.sparkSession, written, run_folder(pages.sparkSession, "packages"))


# ---- reading ----------------------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """A ZIP member: where its local header begins, how it is packed and how long it is."""

    header: int
    method: int
    length: int


def _at(file, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def zip_members(file, size: int) -> dict[str, Member]:
    """The members that a ZIP file's central directory lists, ZIP64 included."""
    tail_at = max(0, size - 65_557)
    tail = _at(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail_at + end - 20
    if locator >= 0 and (found := _at(file, locator, 20))[:4] == b"PK\x06\x07":
        count, length, start = struct.unpack_from("<QQQ", _at(file, struct.unpack_from("<Q", found, 8)[0], 56), 32)
    directory, members, at = _at(file, start, length), {}, 0
    for _ in range(count):
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_len].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, header = (next(large) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            extra = extra[4 + n :]
        members[name] = Member(header, method, packed)
        at += 46 + name_len + extra_len + note_len
    return members


def stored_at(file, member: Member) -> int:
    """Where a stored member's own bytes begin."""
    if member.method != 0:
        raise ValueError("a compressed ZIP member can't be read in place")
    name_len, extra_len = struct.unpack_from("<HH", _at(file, member.header, 30), 26)
    return member.header + 30 + name_len + extra_len


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records of each package: where a run starts, and its records' lengths."""
    for path in (x.as_py() for batch in batches for x in batch.column(0)):
        store, name = fs.FileSystem.from_uri(path)
        with store.open_input_file(name) as file:
            members = zip_members(file, file.size())
            start, index = stored_at(file, members[DATA]), members[INDEX]
            lines = _at(file, stored_at(file, index), index.length).splitlines()
        runs: list[dict] = []
        for entry in map(json.loads, lines):
            at = start + entry["offset"]
            if not runs or at != runs[-1]["end"] or at - runs[-1]["start"] >= READ_BYTES:
                runs.append({"path": path, "start": at, "end": at, "lengths": []})
            runs[-1]["lengths"].append(entry["length"])
            runs[-1]["end"] += entry["length"]
        yield pa.RecordBatch.from_pylist(runs, _RUN)


_RUN = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("lengths", pa.list_(pa.int64()))])
_RECORD = pa.schema([
    ("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def parse_record(data: bytes) -> dict:
    """The fields and payload of one WARC record; a response's digest and length are taken from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    own = fields["WARC-Type"] != "revisit"
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": fields["WARC-Refers-To"].strip("<>") if "WARC-Refers-To" in fields else None,
        "payload_digest": digest_of(payload) if own else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": len(payload) if own else int(fields["X-Payload-Length"]),
        "payload": payload if own else None,
    }


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in (row for batch in batches for row in batch.to_pylist()):
        store, name = fs.FileSystem.from_uri(run["path"])
        with store.open_input_file(name) as file:
            data = memoryview(_at(file, run["start"], run["end"] - run["start"]))
        rows, at, held = [], 0, 0
        for length in run["lengths"]:
            rows.append(parse_record(gzip.decompress(data[at : at + length])))
            at += length
            held += len(rows[-1]["payload"] or b"")
            if held >= READ_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages at ``path``, one row each, payloads included.

    Packages are never unpacked: a first step reads directories and indexes, then
    runs of records are dealt to tasks, which range-read them. Revisits have no
    payload. An empty list of packages gives no rows.
    """
    ship_package_code()
    runs = packages.select("path").mapInArrow(_locate, "path string, start long, end long, lengths array<long>")
    runs = stage(packages.sparkSession, runs, run_folder(packages.sparkSession, "package_runs"))
    kinds = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    # A run is a small row that stands for megabytes, so tasks are set by number, not by size.
    return runs.repartition(min(max(1, runs.count()), READ_TASKS), "path", "start").mapInArrow(_fetch, f"{kinds}, payload binary")
