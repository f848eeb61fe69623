"""WARC archives of stored pages, written in shards and read back.

Records are dealt to shards by ranges of page_id and sorted there, so the same
pages and number of shards give the same files.  A shard starts a new file when
the compressed size of one passes a limit.  A file is written under a temporary
name and renamed when it is complete, and the manifest is written last: a file
that it doesn't list is left over from a lost task and is never read.

Headers and digests are made anew from the payload.  Of pages with equal payload
the first is a response, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import limit_batches, stored
from ..session import work_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLES = 50
BATCH_BYTES = 4 << 20


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{payload_digest}')}>"


def http_head(payload: bytes) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record, uncompressed; ``refers_to`` makes it a revisit, without the payload."""
    sha1 = digest(payload)
    block = http_head(payload) + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page_id, sha1),
              "WARC-Date": date, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{sha1}", "WARC-Block-Digest": f"sha1:{digest(block)}"}
    if url is not None:  # control characters would end the header
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to, sha1), "Refers-To-Page": refers_to}
    if page_id is not None:
        fields["Page"] = page_id
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


class ShardFiles:
    """Writes the records of one shard into files of about ``max_bytes``, compressed one by one."""

    def __init__(self, folder: str, shard: int, max_bytes: int):
        self.fs, self.folder = pa.fs.FileSystem.from_uri(folder)
        self.shard, self.max_bytes = shard, max_bytes
        self.attempt, self.done, self.out = uuid.uuid4().hex, [], None

    def add(self, data: bytes) -> None:
        if self.out is None:
            self.temporary = f"{self.folder}/{self.attempt}-{len(self.done)}.tmp"
            self.out, self.records, self.size = self.fs.open_output_stream(self.temporary, compression=None), 0, 0
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        self.out.write(member)
        self.records, self.size = self.records + 1, self.size + len(member)
        if self.size >= self.max_bytes:
            self.finish()

    def finish(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"shard-{self.shard:06d}-{len(self.done):04d}.warc.gz"
            self.fs.move(self.temporary, f"{self.folder}/{name}")
            self.done.append({"file": name, "records": self.records, "size": self.size})
            self.out = None


def write_archives(pages: DataFrame, folder: str, shards: int | None = None, max_bytes: int = 256 << 20,
                   min_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url and html of every page below ``folder``, which must be new, and return the manifest.

    The manifest (file, records, size) is also written to ``folder``/manifest.
    Payloads shorter than ``min_revisit`` bytes are never revisits.  Null html is
    an empty payload, a null url is left out.  A row that repeats another is a
    response if that is.  Pages without page_id come first and are responses.
    ``shards`` is the number of shuffle partitions unless it is given.
    """
    spark = pages.sparkSession
    limit_batches(spark, 250)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    marks = stored(pages.select("page_id", F.unhex(F.sha1("payload")).alias("sha1"), F.length("payload").alias("size")), "payloads")
    firsts = marks.where(F.col("size") >= min_revisit).groupBy("sha1").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    # A revisit is announced by a row of its own that sorts right before its page.
    notes = marks.join(firsts, "sha1").where("page_id > refers_to").select(
        "page_id", F.lit(None).cast("string").alias("url"), F.col("sha1").alias("payload"), "refers_to")
    every = max(1, marks.count() // (SAMPLES * shards))
    sample = marks.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).select("page_id").dropna().toPandas()
    ids = np.sort(sample["page_id"].to_numpy(np.int64))  # about SAMPLES for each shard
    edges = ids[np.linspace(0, len(ids), shards + 1).astype(int)[1:-1]] if len(ids) else ids

    @F.pandas_udf("int")
    def shard_of(page_id):
        found = np.searchsorted(edges, page_id.fillna(-(1 << 63)).to_numpy(np.int64), "right")
        return page_id.__class__(found.astype(np.int32))

    rows = (pages.withColumn("refers_to", F.lit(None).cast("bigint")).union(notes)
            .withColumn("shard", shard_of("page_id")).repartition(shards, "shard")
            .sortWithinPartitions("shard", "page_id", F.col("refers_to").asc_nulls_last(), "payload"))
    spark.createDataFrame([(shards,)], "shards int").write.json(f"{folder}/about")  # makes the folder

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, done, page, known = None, [], None, {}
        for batch in batches:
            for page_id, url, payload, refers_to, shard in zip(*(c.to_pylist() for c in batch.columns)):
                if files is None or files.shard != shard:
                    if files:
                        files.finish()
                        done += files.done
                    files = ShardFiles(folder, shard, max_bytes)
                if page_id != page:
                    page, known = page_id, {}
                if refers_to is not None:
                    known[payload] = refers_to
                else:
                    first = known.get(hashlib.sha1(payload).digest()) if known else None
                    files.add(record(page_id, url, payload, first, date))
        if files:
            files.finish()
            yield pa.RecordBatch.from_pylist(done + files.done, pa.schema(
                [("file", pa.string()), ("records", pa.int64()), ("size", pa.int64())]))

    rows.mapInArrow(run, "file string, records bigint, size bigint").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an uncompressed archive."""
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files in a manifest: page_id, url, record_type, refers_to
    (a page_id), payload_bytes, payload_digest, and the payload (null for revisits).

    A record whose payload doesn't match its digest is an error.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def whole(value: str | None) -> int | None:
        return None if value is None else int(value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pa.fs.FileSystem.from_uri(folder)
        out, size = [], 0
        for name in (name for batch in batches for name in batch.column("file").to_pylist()):
            with fs.open_input_stream(f"{root}/{name}", compression=None) as data, gzip.GzipFile(fileobj=data) as stream:
                for fields, block in records_of(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    http = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                    sha1 = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    is_response = fields["WARC-Type"] == "response"
                    if is_response and digest(payload) != sha1:
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']} in {name}")
                    out.append((whole(fields.get("Page")), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                                whole(fields.get("Refers-To-Page")), int(http["Content-Length"]), sha1,
                                payload if is_response else None))
                    size += len(payload) + 200
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
                        out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    # A fixed number of tasks: Spark would merge these short rows into one, which would read every file.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.select("file").repartition(tasks, "file").mapInArrow(
        run, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
             "payload_digest string, payload binary")


def new_folder(pages: DataFrame) -> str:
    """A folder for archives in the cluster's shared storage."""
    return work_path(pages.sparkSession, "llm", "archives")
