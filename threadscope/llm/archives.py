"""Web archives: WARC records in ZIP packages, written and read in parallel.

A package holds members with WARC records, each record compressed on its own,
and next to each member an index with the place of every record.  All members
are stored without further compression, so a reader finds them through the
package's directory at the end of the file and reads any range of records
without unpacking anything.
"""

from __future__ import annotations

import gzip
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.tables import written

RECORDS_PER_MEMBER = 2000
TASK_BYTES = 64 << 20  # compressed records that one task reads back
READ_AHEAD = 8_000_000
RECORD_URN = "urn:row:"

RECORD_SCHEMA = ("id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "digest string, payload binary")


def open_store(url: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URL such as file:/x, hdfs://h/x or s3://b/x."""
    scheme, _, rest = url.partition(":")
    if scheme == "file" or url.startswith("/"):
        return pafs.LocalFileSystem(), "/" + (rest if scheme == "file" else url).lstrip("/")
    return pafs.FileSystem.from_uri(url)


# Writing

def plan_revisits(pages: DataFrame, id_col: str, payload: str, least_bytes: int = 100) -> DataFrame:
    """Adds ``digest`` and ``refers_to``: the smallest id with an equal payload,
    or null where that is the row itself or the payload has under ``least_bytes``."""
    pages = pages.withColumn("digest", F.sha2(payload, 256))
    shared = (pages.filter(F.octet_length(payload) >= least_bytes).groupBy("digest")
              .agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    joined = pages.join(shared, "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("first_id") != F.col(id_col), F.col("first_id"))).drop("first_id")


def warc_record(row: dict, date: str) -> bytes:
    """One compressed record.  A revisit has only the HTTP header, whose content
    length still tells the size of the payload."""
    revisit = row["refers_to"] is not None
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(row['payload'])}\r\n\r\n").encode()
    block = http if revisit else http + row["payload"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{RECORD_URN}{row['id']}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{row['digest']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if row["url"]:
        head.append("WARC-Target-URI: " + "".join(row["url"].splitlines()))
    if revisit:
        head += [f"WARC-Refers-To: <{RECORD_URN}{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_package(sink, records: Iterator[bytes], per_member: int = RECORDS_PER_MEMBER) -> int:
    """Write records and their indexes to a binary stream as a ZIP package."""
    total, record = 0, next(records, None)
    with zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED, allowZip64=True) as package:
        member = 0
        while record is not None:
            places, at = [], 0
            with package.open(f"data/{member:06d}.warc.gz", "w", force_zip64=True) as out:
                while record is not None and len(places) < per_member:
                    out.write(record)
                    places.append(struct.pack("<QQ", at, len(record)))
                    at += len(record)
                    record = next(records, None)
            package.writestr(f"indexes/{member:06d}.idx", b"".join(places))
            total += len(places)
            member += 1
    return total


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> DataFrame:
    """Write every row as a WARC record; returns the packages' (path, records).

    Payloads are UTF-8, null ones empty.  Each task writes packages under names
    of their own and reports them when they are complete, so packages of tasks
    that were lost or repeated are in no result.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc_record({c: batch[c][i].as_py() for c in batch.schema.names}, date)
                   for batch in batches for i in range(batch.num_rows))
        first = next(records, None)
        if first is None:
            return
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.zip"
        with store.open_output_stream(f"{root}/{name}", compression=None) as sink:
            total = write_package(sink, (r for part in ([first], records) for r in part))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [total]})

    planned = plan_revisits(rows, "id", "payload")
    return written(planned.mapInArrow(run, "path string, records long"), "archive_list")


# Reading

def package_members(file) -> dict[str, tuple[int, int]]:
    """Place and size of every stored member, from the package's directory.

    The end record gives the directory's place; where its fields are full, the
    ZIP64 record before it does, and likewise the extra field of a member.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record with the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package: no end record")
    entries, length, start = struct.unpack_from("<HII", tail, at + 10)
    if entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
        signature, _, end64 = struct.unpack("<4sIQ", file.read_at(16, tail_at + at - 20))
        if signature != b"PK\x06\x07":
            raise ValueError("ZIP64 locator missing")
        entries, length, start = struct.unpack_from("<QQQ", file.read_at(56, end64), 32)
    directory = file.read_at(length, start)
    members, at = {}, 0
    for _ in range(entries):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode("utf-8", "replace")
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        at += 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that are full above, in this order
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        if method == 0:
            n_name, n_extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = (header + 30 + n_name + n_extra, packed)
    return members


def parse_record(data: bytes) -> tuple:
    """Values of ``RECORD_SCHEMA`` for one compressed record."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    number = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_URN)) if name in fields else None
    declared = next(int(line.split(b":")[1]) for line in http.split(b"\r\n")
                    if line.lower().startswith(b"content-length:"))
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"],
            number("WARC-Refers-To"), declared if revisit else len(payload),
            fields["WARC-Payload-Digest"].removeprefix("sha256:"), None if revisit else payload)


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the packages in column ``path``.

    One step reads the directories, the next the records, in as many tasks as
    their size asks for and never more than a few megabytes at once.  ``digest``
    is the one that the record states; revisits have no payload.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    found = package_members(file)
                data = [m for m in found if m.startswith("data/")]
                index = [found[m.replace("data/", "indexes/").removesuffix(".warc.gz") + ".idx"] for m in data]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(data), pa.string()),
                    "data_at": pa.array([found[m][0] for m in data], pa.int64()),
                    "data_size": pa.array([found[m][1] for m in data], pa.int64()),
                    "index_at": pa.array([i[0] for i in index], pa.int64()),
                    "index_size": pa.array([i[1] for i in index], pa.int64())})

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path, data_at, index_at, index_size in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    places = list(struct.iter_unpack("<QQ", file.read_at(index_size, index_at)))
                    while places:
                        start, n = places[0][0], 1
                        while n < len(places) and sum(places[n]) - start <= READ_AHEAD:
                            n += 1
                        data = file.read_at(sum(places[n - 1]) - start, data_at + start)
                        rows = [parse_record(data[at - start:at - start + size]) for at, size in places[:n]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        places = places[n:]

    found = written(packages.select("path").mapInArrow(
        members, "path string, data_at long, data_size long, index_at long, index_size long"), "archive_members")
    # The list is tiny beside what it points to, so Spark would give it to one task
    # unless told the number.
    size = found.agg(F.sum("data_size")).first()[0] or 0
    tasks = max(int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TASK_BYTES + 1)
    return found.drop("data_size").repartition(tasks, "path", "data_at").mapInArrow(records, RECORD_SCHEMA)
