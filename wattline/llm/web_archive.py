"""Web archives: pages written as WARC records, read back and indexed by address and time.

Each task that reads archives leaves its captures as a sorted run.  The runs are
then merged range by range with a tree of losers: the next capture costs one
match per level of the tree, so the captures of every address come out in the
order of time without sorting all of them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize
from .words import prepare

# Bytes of one archive, which a task holds whole when reading; a longer record has an archive of its own.
ARCHIVE_BYTES = 16_000_000
# Payloads from this size on are stored once.
LEAST_REPEATED = 1_000
# Captures that one task merges.
MERGE_ROWS = 200_000
BREAK = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ENTRY = ("url_key string, captured_at string, record_id string, record_type string, refers_to string, payload_bytes long, "
         "payload_digest string, archive string, offset long, length long")
ENTRY_NAMES = [x.split()[0] for x in ENTRY.split(", ")]


def _records(pages: DataFrame, least_repeated: int) -> DataFrame:
    """The text of one WARC record for each page (``id, url, payload, time``)."""
    size = F.octet_length("payload")
    content = F.when(size >= least_repeated, F.unhex(F.sha2("payload", 256)))
    first = materialize(pages.select("id", content.alias("content")).where("content is not null")
                        .groupBy("content").agg(F.max("id").alias("original"), F.count("*").alias("n")), "payloads")
    first = broadcast_if_small(first.where("n > 1").select("content", "original"), max_rows=500_000)
    pages = pages.withColumn("content", content).join(first, "content", "left")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))

    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(BREAK))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    http = F.concat(F.lit("HTTP/1.1 200 OK" + BREAK + "Content-Type: text/html; charset=UTF-8" + BREAK), line("Content-Length", size), F.lit(BREAK))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    head = F.concat(
        F.lit("WARC/1.1" + BREAK), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")), line("WARC-Date", F.col("time")), F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1("payload"))),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(IDENTICAL)), line("WARC-Refers-To", name("original")))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(block)), F.lit(BREAK))
    return pages.select(F.concat(head, block).cast("binary").alias("record"))


def _filled(limit: int):
    """Join records into archives of ``limit`` bytes."""
    def fill(batches):
        held, size = [], 0
        for batch in batches:
            for record in batch.column("record").to_pylist():
                if held and size + len(record) > limit:
                    yield pa.RecordBatch.from_pydict({"archive": [b"\r\n\r\n".join(held)]})
                    held, size = [], 0
                held.append(record)
                size += len(record) + 4
        if held:
            yield pa.RecordBatch.from_pydict({"archive": [b"\r\n\r\n".join(held)]})
    return fill


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   time_col: str | None = None, archive_bytes: int = ARCHIVE_BYTES, least_repeated: int = LEAST_REPEATED) -> None:
    """Write one WARC record for each row of ``pages`` to archives in the new folder ``folder``.

    Of equal payloads of ``least_repeated`` bytes or more, the one with the
    largest id is stored and the others become revisits of it; rows that repeat
    that id store it again.  A null payload is empty, a null address is left out,
    and a null id counts as the smallest.  Without ``time_col``, records bear the
    time of writing.
    """
    prepare(pages.sparkSession)
    time = F.current_timestamp() if time_col is None else F.col(time_col)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
                        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("time"))
    archives = _records(rows, least_repeated).mapInArrow(_filled(archive_bytes), "archive binary")
    # The writer ends each archive with the blank lines that end a record.
    archives.select(F.col("archive").cast("string")).write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", 1).text(folder)


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """``(offset, length, fields, block)`` of each record; lengths come from the
    headers, so blocks may hold anything, other records included."""
    at = 0
    while at < len(archive):
        start = archive.index(b"\r\n\r\n", at) + 4
        fields = dict(x.split(": ", 1) for x in archive[at:start - 4].decode().split(BREAK)[1:])
        end = start + int(fields["Content-Length"])
        yield at, end + 4 - at, fields, archive[start:end]
        at = end + 4


def url_key(url: str | None) -> str:
    """Sort key that keeps the pages of a site together: the host's labels from
    the right, then path and query.  Text that is no address is its own key."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname, parts.port
    except ValueError:
        return url or ""
    if not host:
        return url or ""
    site = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{site}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _page(name: str | None) -> str | None:
    return name.removeprefix("<urn:page:").removesuffix(">") or None if name else None


def _index(batches):
    """One sorted run of captures for each task."""
    run = []
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            for offset, length, fields, block in read_records(content.as_py()):
                head, payload = block.split(b"\r\n\r\n", 1)
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"{path}: the record at {offset} is damaged")
                size = next(int(x.split(b": ")[1]) for x in head.split(b"\r\n") if x.startswith(b"Content-Length"))
                run.append((url_key(fields.get("WARC-Target-URI")), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), fields["WARC-Type"],
                            _page(fields.get("WARC-Refers-To")), size, digest, path, offset, length))
    run.sort(key=lambda x: (x[0].encode(), x[1], x[7], x[8]))
    if run:
        columns = [pa.array(x) for x in zip(*run)]
        columns = [x.cast(pa.string()) if pa.types.is_null(x.type) else x for x in columns]
        place = pa.array(np.arange(len(run)))
        own = pa.array(np.full(len(run), TaskContext.get().partitionId()))
        yield pa.RecordBatch.from_arrays([*columns, own, place], [*ENTRY_NAMES, "run", "place"])


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """``(run, place)`` of all entries of sorted runs in order; equal entries by run.

    Each inner node keeps the loser of its match.  When the winner's run moves
    on, only the matches between its leaf and the root are played again.
    """
    n = len(runs)
    at = [0] * n

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (x == y and a < b)

    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if n > 1 else 0
    for _ in range(sum(map(len, runs))):
        yield best, at[best]
        at[best] += 1
        node = (best + n) // 2
        while node:
            if beats(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches):
    """Merge the parts of all runs that fall into this task's range."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).sort_by([("run", "ascending"), ("place", "ascending")])
    edges = np.flatnonzero(np.diff(rows.column("run").to_numpy(), prepend=-1, append=-1))
    keys = list(zip([x.encode() for x in rows.column("url_key").to_pylist()], *[rows.column(c).to_pylist() for c in ("captured_at", "archive", "offset")]))
    order = [edges[run] + place for run, place in merge_runs([keys[a:b] for a, b in zip(edges, edges[1:])])]
    yield from rows.select(ENTRY_NAMES).take(pa.array(order)).to_batches()


def capture_histories(spark: SparkSession, folder: str, id_type: str = "long", merge_rows: int = MERGE_ROWS) -> DataFrame:
    """The captures in the archives of ``folder``, ordered by address and time over all partitions.

    One row per record: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to, url_key, captured_at, archive, offset, length``; the last three
    say where the record is.  Payloads are checked against their digests.
    """
    prepare(spark)
    runs = materialize(spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        _index, f"{ENTRY}, run long, place long"), "capture_runs")
    ranges = max(1, -(-runs.count() // merge_rows))
    # Addresses with many captures are cut by time as well.
    merged = runs.repartitionByRange(ranges, "url_key", "captured_at", "archive", "offset").mapInArrow(_merge, ENTRY)
    return merged.select(F.col("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                         F.col("refers_to").cast(id_type).alias("refers_to"), "url_key", "captured_at", "archive", "offset", "length")
