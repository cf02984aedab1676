"""Web pages as WARC archives with an index of byte ranges.

Each task writes one archive of separately compressed records and returns an index row
per record: file, offset, length, URL and payload digest.  Readers choose rows of the
index; these are sorted by place, and neighbouring ranges are read in one go.

Of pages with equal payloads the one with the largest id is stored as a ``response``; the
others are ``revisit`` records that refer to it and hold no payload of their own.
Payloads shorter than ``least_bytes`` are always stored.  Null pages have an empty
payload.  Pages without an id never serve others as the stored copy, unless none has one;
repeated rows with the largest id are all stored.  Other columns are ignored.

A task that runs again writes a new file, and only the file of the run that counts is in
the index.
"""

from __future__ import annotations

import base64
import gzip
import math
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_batches import bounded_slices
from strata.session import ensure_folder, new_run_folder
from strata.sources.tables import read_table

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
#: Longest single read, and the gap between wanted records that is read along.
READ_BYTES, GAP_BYTES = 8_000_000, 64_000
#: Bytes of an archive that one reading task takes.
SPLIT_BYTES = 32_000_000


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, original: int | None, written: str) -> tuple[bytes, str, str]:
    """One compressed record with its payload digest and type."""
    digest = base32_digest(payload)
    kind = "response" if original is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload * (original is None)
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "WARC-Profile": None if original is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 5), digest, kind


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` below ``folder``; return the stored index."""
    spark = pages.sparkSession
    ensure_folder(spark, f"{folder}/archives")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"))
    keyed = pages.withColumn("payload", F.unhex(F.sha1("html")))
    repeated = keyed.where(F.octet_length("html") >= least_bytes).groupBy("payload").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    repeated.drop("copies").write.parquet(f"{folder}/repeated")  # Spark then knows its size when it plans the join
    marked = keyed.join(spark.read.parquet(f"{folder}/repeated"), "payload", "left").select(
        "page_id", "url", "html", F.expr("if(original <=> page_id, null, original)").alias("original"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("written"))

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"archives/part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        offset = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as file:
            for part in bounded_slices(batches, "html"):
                rows = []
                for row in part.to_pylist():
                    data, digest, kind = record(row["page_id"], row["url"], row["html"].encode(), row["original"], row["written"])
                    file.write(data)
                    rows.append((name, offset, len(data), row["page_id"], row["url"], digest, kind))
                    offset += len(data)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], INDEX_SCHEMA.names).cast(INDEX_SCHEMA)

    marked.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


INDEX_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                          for name, kind in (field.split() for field in INDEX.split(", "))])


def parse(data: bytes) -> dict:
    """Fields and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    stored = fields["WARC-Type"] == "response"
    if stored and base32_digest(payload) != digest:
        raise ValueError(f"the payload of page {page('WARC-Record-ID')} doesn't have its digest")
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload": payload if stored else None}


def joined_reads(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted ranges in groups that one read each can fetch."""
    group: list[tuple[str, int, int]] = []
    for name, offset, length in rows:
        if group and (name != group[0][0] or offset - sum(group[-1][1:]) > GAP_BYTES
                      or offset + length - group[0][1] > READ_BYTES):
            yield group
            group = []
        group.append((name, offset, length))
    if group:
        yield group


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that rows of the index stand for, read from the archives below ``folder``;
    ``payload`` is null for revisits, and left out without ``payloads``."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * payloads
    kinds = dict(zip(["payload_digest", "record_type", "payload"], [pa.string(), pa.string(), pa.binary()]))

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for group in joined_reads(list(zip(*(column.to_pylist() for column in batch.columns)))):
                start = group[0][1]
                with store.open_input_file(f"{root}/{group[0][0]}") as file:
                    data = file.read_at(sum(group[-1][1:]) - start, start)
                found = [parse(data[a - start : a - start + n]) for _, a, n in group]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[name] for r in found], kinds.get(name, pa.int64())) for name in names], names)

    places = index.select("file", "offset", "length")
    total = places.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    # Spark would size the tasks by the index, which is small; the archives behind it are not.
    tasks = max(math.ceil(total / SPLIT_BYTES), index.sparkSession.sparkContext.defaultParallelism)
    near = places.repartition(tasks, "file", F.floor(F.col("offset") / SPLIT_BYTES)).sortWithinPartitions("file", "offset")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return near.mapInArrow(run, schema + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then describe each record as read back from the archives."""
    folder = new_run_folder(spark, "warc")
    return read_records(write_archives(read_table(spark, sf_dir, "pages"), folder), folder, payloads=False)
