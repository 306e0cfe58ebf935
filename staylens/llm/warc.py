"""Web pages in WARC files inside ZIP archives, read by range without extraction.

An archive holds two stored (uncompressed) members: `archive/data.warc.gz`,
whose records are compressed one by one, and `indexes/index.cdxj`, which says
where each record lies. A reader takes the ZIP directory from the end of the
file, finds the members, and fetches single records from their byte ranges.

Pages with equal payloads are written once; the others are *revisit* records
that refer to the first. Archives may lie on any file system that Arrow
reaches by URI, and are written and read by the executors.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.joins import broadcast_if_small
from staylens.sources.tables import work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def _parse_record(data: bytes) -> dict:
    """The record's fields; a damaged payload raises an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    own = fields["WARC-Type"] == "response"
    if own and (len(payload) != stated or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    page = {name: fields.get(name, "")[len("<urn:page:"):-1] for name in ("WARC-Record-ID", "WARC-Refers-To")}
    return {
        "page_id": int(page["WARC-Record-ID"]) if page["WARC-Record-ID"] else None,
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": stated,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": int(page["WARC-Refers-To"]) if page["WARC-Refers-To"] else None,
        "payload": payload if own else None,
    }


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = 0, archive_bytes: int = 2**28,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per page (`page_id`, `url`, `html`); returns the paths of the archives (`archive`).

    Of pages with equal payloads of at least `min_bytes`, that with the
    smallest id holds the payload and the others refer to it. Rows repeated
    with that id hold it too. A null html is an empty payload; pages without
    an id refer to one with an id if there is any. `folder` defaults to a new
    one beside the session's checkpoints. A task that is run again writes new
    archives, and only those of finished tasks are returned.
    """
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "archives")
    given = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("html")).withColumn("sha", F.sha1("html"))
    shared = (
        given.where(F.octet_length("html") >= min_bytes).groupBy("sha")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint()
    )
    matched = given.join(broadcast_if_small(shared), "sha", "left").select(
        "page_id", "url", "html", F.expr("nullif(first_id, page_id)").alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        row = next(rows, None)
        while row:
            name, lines, at = f"{uuid.uuid4().hex}.zip", [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as records:
                    while row and at < archive_bytes:
                        squeeze = zlib.compressobj(1, wbits=31)
                        data = squeeze.compress(_record(*row, date)) + squeeze.flush()
                        records.write(data)
                        lines.append(json.dumps({"page": row[0], "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX, "\n".join(lines))
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"]})

    return matched.mapInArrow(write, "archive string").checkpoint()


def read_directory(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of each stored member of a ZIP file, ZIP64 included, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    file.seek(tail_at)
    tail = file.read()
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    if tail[max(0, end - 20):end].startswith(b"PK\x06\x07"):
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        (method,) = struct.unpack_from("<H", directory, at + 10)
        _, plain, name_length, extra_length, note_length = struct.unpack_from("<LLHHH", directory, at + 20)
        (header,) = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # 64-bit values stand here for those fields only that are full, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                if struct.unpack_from("<L", directory, at + 20)[0] == 0xFFFFFFFF:
                    next(wide)
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            file.seek(header)
            name_here, extra_here = struct.unpack_from("<HH", file.read(30), 26)
            members[name] = (header + 30 + name_here + extra_here, plain)
        at += 46 + name_length + extra_length + note_length
    return members


def read_records(archives: DataFrame, ranges_per_task: int = 20_000) -> DataFrame:
    """Every record of the `archive`s: `page_id`, `url`, size and digest of its payload, type, `refers_to`, `payload`.

    The indexes are read first; the records are then fetched by byte range in
    tasks of their own, up to about `ranges_per_task` each. Revisits have a null payload, but state its size and
    digest. No archives give no rows.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = fs.FileSystem.from_uri(path)
                with system.open_input_file(inner) as file:
                    members = read_directory(file)
                    at, length = members[INDEX]
                    file.seek(at)
                    lines = [json.loads(line) for line in file.read(length).decode().splitlines()]
                start = members[RECORDS][0]
                yield pa.RecordBatch.from_pydict({
                    "archive": [path] * len(lines),
                    "start": [start + x["offset"] for x in lines], "length": [x["length"] for x in lines],
                })

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            rows = batch.to_pylist()
            for some in (rows[i:i + 500] for i in range(0, len(rows), 500)):
                found = []
                for row in some:
                    if row["archive"] != opened:
                        if file:
                            file.close()
                        opened = row["archive"]
                        system, inner = fs.FileSystem.from_uri(opened)
                        file = system.open_input_file(inner)
                    file.seek(row["start"])
                    found.append(_parse_record(zlib.decompress(file.read(row["length"]), wbits=31)))
                yield pa.RecordBatch.from_pylist(found, schema=schema)
        if file:
            file.close()

    places = archives.select("archive").mapInArrow(locate, "archive string, start bigint, length bigint").checkpoint()
    # A stated number of tasks: these rows are so small that Spark would merge them all into one.
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, math.ceil(places.count() / ranges_per_task))
    spread = places.repartitionByRange(tasks, "archive", "start").sortWithinPartitions("archive", "start")
    return spread.mapInArrow(
        fetch, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string,"
        " refers_to bigint, payload binary"
    )
