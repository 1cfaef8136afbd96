"""Write web pages to WARC archives and read them back as ordered capture histories.

Every page becomes one record, compressed by itself. Of pages with equal payloads the one
with the smallest id holds the payload; the others are revisit records that refer to it.
Reading an archive gives a run of captures sorted by URL key and time. The runs are dealt out
by ranges of that order, and each task merges its part of all runs with a loser tree, so the
result is sorted across all its partitions.

A null html is an empty payload; a null URL has an empty key. Repeated rows become records of
their own. An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import posixpath
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.session import ship_package, work_folder

REVISIT_FROM = 0  # bytes; smaller payloads are always stored
ORDER = ["url_key", "captured", "page_id"]

CAPTURES = (
    "run string, url_key string, captured string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long"
)


def url_key(url: str | None) -> str:
    """Host labels from the right, then path and query: pages of a site stand together."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not a URL: it sorts by its own text
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{host}){parts.path or '/'}{query}".lower() if host else f"{parts.path}{query}".lower()


def record(page: int, url: str | None, captured: str, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed WARC record. A revisit has no payload, only its digest and length."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    body = payload if refers_to is None else b""
    address = "".join(c for c in url or "" if c.isprintable())
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {captured}", f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines.insert(3, f"WARC-Refers-To: <urn:page:{refers_to}>")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 3, mtime=0)


def records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of an archive, in order."""
    with gzip.open(archive) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError("an archive record doesn't begin with its version")
            headers = {}
            while (line := stream.readline().strip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            body = stream.read(int(headers["Content-Length"]))
            stream.read(4)
            yield headers, body


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, captured, html) to archives in ``folder``, one for each
    task, and return their paths."""
    from scenelake.sources.tree import _filesystem

    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select("page_id", "url", "captured", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    key = F.sha2("payload", 256)
    firsts = (
        pages.select("page_id", F.length("payload").alias("n"), key.alias("same")).where(F.col("n") >= REVISIT_FROM)
        .groupBy("same").agg(F.min("page_id").alias("first"))
    )
    marked = pages.withColumn("same", key).join(firsts, "same", "left").select(
        "page_id", "url", "captured", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    )
    fs, base = _filesystem(folder)
    fs.create_dir(base, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _filesystem(folder)
        name = posixpath.join(base, f"{uuid.uuid4().hex}.warc.gz")  # a repeated task writes another file
        out, n = None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or fs.open_output_stream(name, compression=None)
                out.write(record(*row))
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([posixpath.basename(name)]), pa.array([n])], ["archive", "records"])

    written = marked.mapInArrow(write, "archive string, records long")
    written.write.parquet(f"{folder}-list")  # names only the files of tasks that counted
    return spark.read.schema(written.schema).parquet(f"{folder}-list")


def read_runs(archives: DataFrame, folder: str) -> DataFrame:
    """The captures of each archive; a run is an archive's captures in order."""
    from scenelake.sources.tree import _filesystem

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _filesystem(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with fs.open_input_file(posixpath.join(base, name)) as archive:
                    for head, body in records(archive):
                        kind, digest = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:")
                        if kind == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
                            raise ValueError(f"the payload of {head['WARC-Record-ID']} in {name} is damaged")
                        number = lambda h: int(head[h].removeprefix("<urn:page:").removesuffix(">")) if h in head else None
                        rows.append((
                            name, url_key(head["WARC-Target-URI"]), head["WARC-Date"], number("WARC-Record-ID"),
                            int(head["WARC-Payload-Length"]), digest, kind, number("WARC-Refers-To"),
                        ))
                rows.sort(key=lambda r: r[1:4])
                kinds = [pa.string()] * 3 + [pa.int64()] * 2 + [pa.string()] * 2 + [pa.int64()]
                names = [f.split()[0] for f in CAPTURES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    tasks = max(1, min(archives.count(), 10_000))
    return archives.select("archive").repartition(tasks).mapInArrow(read, CAPTURES)


def merge(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs by a tree of losers: each inner node keeps the loser of its match, so
    the next smallest row costs one match per level. Node k's children are 2k and 2k + 1, and
    run i is leaf ``len(runs) + i``."""
    k = len(runs)
    heads = [next(r, None) for r in runs]

    def wins(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or (heads[a], a) < (heads[b], b))

    winners, losers = [0] * k + list(range(k)), [0] * max(k, 1)
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    top = winners[1] if k > 1 else 0
    while k and heads[top] is not None:
        yield heads[top]
        heads[top] = next(runs[top], None)
        node = (k + top) // 2
        while node:
            if wins(losers[node], top):
                losers[node], top = top, losers[node]
            node //= 2


def histories(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and id, over all partitions."""
    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[0], []).append(row[1:4] + row)
        if schema:
            for run in runs.values():
                run.sort(key=lambda r: r[:3])  # pieces of a sorted run, at most out of turn
            rows = [r[3:] for r in merge([iter(r) for r in runs.values()])]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return captures.repartitionByRange(*ORDER).mapInArrow(ordered, captures.schema)


def page_histories(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of the folder, written to archives and read back. Pages carry no time of
    capture, so their ids stand for seconds."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").withColumn(
        "captured", F.date_format(F.timestamp_seconds(F.col("page_id") + 1_600_000_000), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    )
    ship_package(spark)
    archives = work_folder(spark, "archives")
    captures = read_runs(write_archives(pages, archives), archives)
    runs = work_folder(spark, "capture-runs")
    captures.write.parquet(runs)
    ordered = histories(spark.read.schema(captures.schema).parquet(runs))
    return ordered.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
