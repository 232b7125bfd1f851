"""Write pages as WARC archives, and read them back.

The same pages always give the same archives: shards are ranges of page ids
whose bounds come from ids chosen by a hash, records are sorted within them,
and headers and digests are made anew from the page. Each record is a gzip
member of its own. A task writes a file under a temporary name, renames it
when it is complete, and starts the next once it has `roll_bytes`; the
manifest lists what is committed, and readers open only those files. A task
that runs again finds its finished files and leaves them as they are.

Of equal payloads of at least 100 bytes, the smallest page id gets the
response record and the others a revisit record that refers to it.

Null html is an empty payload, a null url an empty target. Page ids should be
unique and not null: repeated rows each get a record, and a null id sorts
first and is never referred to.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads shorter than this are always written out.
REVISIT_FROM = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, shard int, records long, bytes long, first_id long, last_id long"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
#: Ids looked at to place the shard bounds, about.
SAMPLED_IDS = 20_000
CHUNK = 1 << 20
#: Most tasks that read archives; each reads several files where there are more.
READING_TASKS = 10_000
CONTROL = re.compile(r"[\x00-\x1f\x7f]")


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record: WARC headers, then the HTTP headers and, for a response, the payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date),
        # Only characters that could end a header line are escaped; urls without them come back unchanged.
        ("WARC-Target-URI", CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url or "")),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if refers_to is None:
        block += payload
    else:
        headers += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", PROFILE)]
    headers += [("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"), ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + block + b"\r\n\r\n"


def with_references(pages: DataFrame, path: str) -> DataFrame:
    """page_id, url, html, the payload's digest, and for revisits the page referred to."""
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long_ones = digested.where(F.octet_length("html") >= REVISIT_FROM)
    shared = long_ones.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first")).where("n > 1")
    # Written first: knowing the table's size, Spark need not move all payloads to join a small one.
    shared.select("digest", "first").write.parquet(f"{path}/repeated")
    return digested.join(pages.sparkSession.read.parquet(f"{path}/repeated"), "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    )


def shard_bounds(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """Page ids at which a new shard begins; they depend on the pages only, not on how Spark has cut the table."""
    size = pages.agg(F.count("page_id").alias("rows"), F.sum(F.octet_length("html")).alias("bytes")).first()
    every = max(1, size.rows // SAMPLED_IDS)
    chosen = pages.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0))
    ids = np.sort(np.array([r.page_id for r in chosen.select("page_id").collect()], dtype=np.int64))
    shards = max(1, -(-(size.bytes or 0) // shard_bytes))
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


def write_archives(
    pages: DataFrame, path: str, shard_bytes: int = 1 << 25, roll_bytes: int = 1 << 22, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Archive pages (page_id, url, html) under `path`; returns the manifest, also kept there as a table.

    `path` must be reachable from every executor. A shard holds about
    `shard_bytes` of html, which is several files of `roll_bytes` once compressed;
    `date` is the capture time written to the headers.
    """
    spark = pages.sparkSession
    bounds = shard_bounds(pages, shard_bytes)

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, ids.fill_null(-(2**63)).to_numpy(), side="right").astype(np.int32))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(path)
        shard = TaskContext.get().partitionId()
        out = name = temporary = None
        committed: list[tuple] = []
        number = records = size = 0
        first = last = None

        def commit() -> None:
            out.close()
            if store.get_file_info(f"{root}/data/{name}").type == fs.FileType.NotFound:
                store.move(temporary, f"{root}/data/{name}")
            else:  # an earlier attempt of this task has committed the same bytes
                store.delete_file(temporary)
            committed.append((name, shard, records, size, first, last))

        for frame in frames:
            for row in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                if out is None:
                    name = f"shard-{shard:06d}-{number:05d}.warc.gz"
                    temporary = f"{root}/unfinished/{name}.{uuid.uuid4().hex}"
                    out, records, size, first = store.open_output_stream(temporary), 0, 0, row.page_id
                record = warc_record(row.page_id, row.url, row.html.encode(), row.digest, row.refers_to, date)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                out.write(member)
                records, size, last = records + 1, size + len(member), row.page_id
                if size >= roll_bytes:
                    commit()
                    out, number = None, number + 1
        if out is not None:
            commit()
        yield pd.DataFrame(committed, columns=["file", "shard", "records", "bytes", "first_id", "last_id"])

    store, root = fs.FileSystem.from_uri(path)
    for folder in ("data", "unfinished"):
        store.create_dir(f"{root}/{folder}", recursive=True)
    # Ids travel as nullable integers: as floats, large ones would lose digits.
    placed = with_references(pages, path).withColumn("shard", shard_of("page_id")).repartitionById(len(bounds) + 1, F.col("shard"))
    ordered = placed.sortWithinPartitions("page_id", "digest", "url").select(
        F.col("page_id").cast("decimal(20,0)"), "url", "html", "digest", F.col("refers_to").cast("decimal(20,0)")
    )
    ordered.mapInPandas(write, MANIFEST).write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The uncompressed gzip members of a file, one at a time."""
    rest = b""
    while True:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            rest = rest or stream.read(CHUNK)
            if not rest:
                if parts:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(unpacker.decompress(rest))
            rest = unpacker.unused_data
        yield b"".join(parts)


def headers_of(block: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields before the first empty line, and what follows it."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def parse_record(member: bytes) -> tuple:
    """A row of RECORD; raises ValueError if the payload does not match its digest."""
    headers, block = headers_of(member)
    http, payload = headers_of(block[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = headers["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
    return (
        page_of(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], payload if kind == "response" else None,
        int(http["Content-Length"]), digest, kind, page_of(headers.get("WARC-Refers-To")),
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the committed files; revisits carry the size and digest of the payload, but not the payload."""
    names = RECORD.replace(",", "").split()[::2]
    schema = pa.schema(
        zip(names, (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/data/{file}", compression=None) as stream:
                    for member in read_members(stream):
                        rows.append(parse_record(member))
                        size += len(member)
                        if size > 8 * CHUNK:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = spark.read.parquet(f"{path}/manifest").select("file")
    # A given number of partitions stays: file names are so short that Spark would otherwise read all archives in one task.
    tasks = max(1, min(files.count(), READING_TASKS))
    return files.repartition(tasks).mapInArrow(read, RECORD)
