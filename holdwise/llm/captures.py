"""Archive web pages as WARC files and index them by address and time.

Archives are written and read by Spark, so they can lie in any store it reaches.  A record
is a line of text whose line end is the blank line that closes a WARC record, and each task
writes one gzip file.  Reading an archive gives a run of captures sorted by address and time.
The runs are then merged: the key space is cut into ranges, and each range's task merges its
part of every run with a loser tree, which yields capture histories in one global order.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise.llm.tables import arrow_types, batch_of
from holdwise.operators.staging import stage
from holdwise.session import ensure_checkpoint_dir

RECORD_END = "\r\n\r\n"
CAPTURE = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url_key string, captured_at string, archive string, record_offset long"
)
KEY = ("url_key", "captured_at", "page_id")


def url_key(url: str) -> str:
    """A sort key that keeps a site's pages together: ``com,example)/path?query``."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url
    site = ",".join(reversed(host.removeprefix("www.").split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{site}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def with_originals(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, captured_at, html) with digest, size and ``refers_to``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest page id is
    the original; ``refers_to`` is its id in the other rows and null elsewhere.  The groups
    are found on digests alone, and only rows that have an original are joined back.
    """
    pages = pages.withColumns({"digest": F.sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html")})
    known = pages.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("digest", "page_id")
    originals = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first"))
    originals = originals.where("first < refers_to").drop("first")
    copies = known.join(originals, "digest").where("page_id < refers_to").distinct()
    return pages.join(copies, ["page_id", "digest"], "left")


def _record() -> Column:
    """The text of one record, without the blank line that ends it."""
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit(RECORD_END),
    )
    original = F.col("refers_to").isNull()
    block = F.concat(head, F.when(original, F.col("html")).otherwise(F.lit("")))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(original, F.lit("response")).otherwise(F.lit("revisit"))),
        line("WARC-Record-ID", F.coalesce(page("page_id"), F.lit("<urn:page:>"))),
        line("WARC-Refers-To", page("refers_to")),
        line("WARC-Profile", F.when(~original, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Date", F.col("captured_at")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(RECORD_END), block,
    )


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record for every row of :func:`with_originals` into gzip files."""
    records = pages.select(_record().alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


def _fields(file: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := file.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_archive(name: str, content: bytes) -> list[dict]:
    """The captures of one archive, sorted; payloads are read by their stated length."""
    found, file = [], gzip.GzipFile(fileobj=io.BytesIO(content))
    def page(field: str | None) -> int | None:
        return int(field[len("<urn:page:") : -1]) if field and field != "<urn:page:>" else None

    while True:
        offset = file.tell()
        if not file.readline():
            break
        record = _fields(file)
        block = io.BytesIO(file.read(int(record["content-length"])))
        file.read(len(RECORD_END))
        block.readline()
        http = _fields(block)
        payload = block.read()
        revisit = record["warc-type"] == "revisit"
        found.append({
            "page_id": page(record["warc-record-id"]),
            "payload_bytes": int(http["content-length"]) if revisit else len(payload),
            "payload_digest": record["warc-payload-digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
            "record_type": record["warc-type"],
            "refers_to": page(record.get("warc-refers-to")),
            "url_key": url_key(record.get("warc-target-uri", "")),
            "captured_at": record.get("warc-date", ""),
            "archive": name,
            "record_offset": offset,
        })
    return sorted(found, key=order_of)


def order_of(capture: dict) -> tuple:
    """Sort key: address, time, page; a missing page id comes first, as in Spark."""
    page = capture["page_id"]
    return capture["url_key"].encode(), capture["captured_at"], page is not None, page or 0, capture["record_offset"]


def merge(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: one comparison per level for each capture.

    Inner nodes keep the run that lost there; the overall winner stands at the root.
    """
    k = len(runs)
    at = [0] * k
    heads = [(order_of(r[0]), n) if r else None for n, r in enumerate(runs)]

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    loser, winner = [0] * k, list(range(-k, k))
    winner[k:] = range(k)
    for node in range(k - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], loser[node] = (a, b) if beats(a, b) else (b, a)
    best = winner[1] if k > 1 else 0
    while k and heads[best] is not None:
        yield runs[best][at[best]]
        at[best] += 1
        heads[best] = (order_of(runs[best][at[best]]), best) if at[best] < len(runs[best]) else None
        node = (best + k) // 2
        while node:
            if beats(loser[node], best):
                best, loser[node] = loser[node], best
            node //= 2


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives in ``folder``; each archive's are sorted."""
    types = arrow_types(spark, CAPTURE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = read_archive(path.as_py().rsplit("/", 1)[-1], content.as_py())
                yield batch_of({f.name: [r[f.name] for r in rows] for f in types}, types)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(run, CAPTURE)


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures of a stored table of sorted runs, in order of address, time and page.

    Ranges are cut on the whole key, so an address with very many captures is spread over
    several tasks.  A task holds the index rows of its range only, never a payload.
    """
    types = arrow_types(runs.sparkSession, CAPTURE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                parts.setdefault(row["archive"], []).append(row)
        # A part that was stored in several pieces may arrive out of order; sorting a sorted list is one pass.
        merged, rows = merge([sorted(p, key=order_of) for p in parts.values()]), []
        for row in merged:
            rows.append(row)
            if len(rows) == 10_000:
                yield batch_of({f.name: [r[f.name] for r in rows] for f in types}, types)
                rows = []
        yield batch_of({f.name: [r[f.name] for r in rows] for f in types}, types)

    return runs.repartitionByRange(*KEY).mapInArrow(run, CAPTURE)


def archive_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    time_col: str | None = None, default_time: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write ``pages`` as WARC archives, read them back and return the merged index.

    One row per page: payload length and SHA-1, record type, the page a revisit refers to,
    the address key, the time, and where the record lies.  ``time_col`` holds capture times
    in ISO 8601; without it all pages get ``default_time``.  A null payload is empty and a
    null address sorts first.  A page without an id is a response that nothing refers to;
    of rows that share an id and a payload, all are responses or all are revisits.
    """
    folder = os.path.join(ensure_checkpoint_dir(pages.sparkSession), "holdwise-archives", uuid.uuid4().hex)
    time = F.col(time_col).cast("string") if time_col else F.lit(None)
    narrow = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(time, F.lit(default_time)).alias("captured_at"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    )
    write_archives(with_originals(narrow), folder)
    return merge_runs(stage(read_runs(pages.sparkSession, folder), "capture-runs"))
