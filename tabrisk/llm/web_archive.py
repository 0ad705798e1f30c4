"""WARC archives of captured pages and a globally ordered index of them.

``write_archives`` stores one record per capture with Spark's own writer, so archives can lie in any
store. A payload of at least ``LEAST_REPEAT`` bytes that occurs more than once is stored once, in the
record with the smallest page_id; the others are revisit records that refer to it.

``read_captures`` streams archives line by line, one record in memory at a time, and checks every stored
payload against its SHA-256 digest, if it has one. Archives of other writers work too: records that are no captures
(``warcinfo``, ``request``, ``metadata``) are passed over, and captures without a page number have a null page_id. ``capture_histories`` is the external merge: each task's captures are sorted
into a run and stored, key ranges are cut so that each holds about ``RANGE_CAPTURES`` captures, and a
loser tree merges the runs within a range by URL key, time and id. A URL captured very often spreads over
several ranges, because time and id are part of the key.

Null payloads count as empty, null URLs stay null and null times come first. Rows that repeat a page_id
are separate captures; such rows and those without an id are told apart by nothing but their content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.llm.store import stored

LEAST_REPEAT = 100
RANGE_CAPTURES = 10_000
BLANK_LINE = "\r\n\r\n"
#: Types of records that hold or stand for a captured payload.
CAPTURED = {b"response", b"revisit", b"resource"}
CAPTURE = "page_id long, url string, url_key string, captured_at string, record_type string, payload_bytes long, payload_digest string, refers_to long"


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html[, captured_at])`` as gzipped WARC files in the folder ``path``.

    Without a column captured_at every record carries ``date``.
    """
    time = F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'") if "captured_at" in pages.columns else F.lit(date)
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), time.alias("time"))
    digest, size = F.sha2(F.col("html").cast("binary"), 256), F.octet_length("html")
    payloads = stored(pages.select("page_id", digest.alias("digest"), size.alias("size")).where(f"size >= {LEAST_REPEAT}"), "payload-digests")
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    repeats = stored(payloads.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "payload-repeats")
    rows = pages.withColumn("digest", digest).join(repeats, ["page_id", "digest"], "left")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(BLANK_LINE))
    revisit = F.col("refers_to").isNotNull()
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.0"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.col("time")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.when(revisit, 0).otherwise(size)),
    )
    record = F.concat(header, F.lit(BLANK_LINE), F.col("http"), F.when(revisit, "").otherwise(F.col("html")))
    rows.withColumn("http", http).select(record.alias("value")).write.option("lineSep", BLANK_LINE).option("compression", "gzip").text(path)


def _records(lines: Iterator[bytes]) -> Iterator[tuple[dict[bytes, bytes], bytes]]:
    """Header fields and block of every record."""
    for line in lines:
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        fields = {}
        while (line := next(lines)) != b"\r":
            name, _, value = line.partition(b":")
            fields[name.lower()] = value.strip()
        length, parts, size = int(fields[b"content-length"]), [], 0
        while size < length + 4:
            parts.append(next(lines))
            size += len(parts[-1]) + 1
        block = b"\n".join(parts) + b"\n"
        if size != length + 4 or not block.endswith(b"\r\n\r\n"):
            raise ValueError(f"a record's block does not have the {length} bytes it states")
        yield fields, block[:length]


def url_key(url: str | None) -> str | None:
    """Sort key of a URL: host labels from the right, then path and query; no scheme, port, www or fragment."""
    if url is None:
        return None
    try:
        parts = urlsplit(url.strip().lower())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _capture(fields: dict[bytes, bytes], block: bytes) -> tuple:
    def number(name: bytes) -> int | None:
        found = re.search(rb"page:(-?\d+)", fields.get(name, b""))
        return int(found[1]) if found else None

    kind, web = fields[b"warc-type"].decode(), b"http" in fields.get(b"content-type", b"")
    http, _, payload = block.partition(b"\r\n\r\n") if web else (b"", b"", block)
    method, _, digest = fields.get(b"warc-payload-digest", b"").decode().rpartition(":")
    if kind == "revisit":
        stated = re.search(rb"(?i)content-length: *(\d+)", http)
        size = int(stated[1]) if stated else None
    else:
        size, own = len(payload), hashlib.sha256(payload).hexdigest()
        if method == "sha256" and len(digest) == len(own) and digest != own:
            raise ValueError(f"the payload of record {fields.get(b'warc-record-id')!r} does not match its digest")
        digest = own
    url = fields[b"warc-target-uri"].decode() if b"warc-target-uri" in fields else None
    time = fields[b"warc-date"].decode() if b"warc-date" in fields else None
    return number(b"warc-record-id"), url, url_key(url), time, kind, size, digest, number(b"warc-refers-to")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, with the columns of ``CAPTURE``."""
    names = [field.split()[0] for field in CAPTURE.split(", ")]
    numbers = {"page_id", "payload_bytes", "refers_to"}

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if n in numbers else pa.string()) for n, x in zip(names, zip(*rows))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for fields, block in _records(line for part in batches for line in part.column(0).to_pylist()):
            if fields[b"warc-type"] not in CAPTURED:
                continue
            rows.append(_capture(fields, block))
            if len(rows) == 1000:
                yield batch(rows)
                rows = []
        if rows:
            yield batch(rows)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, CAPTURE)


class LoserTree:
    """Merges sorted runs; each inner node keeps the loser of its match, so a step replays one path to the root."""

    def __init__(self, runs: list[Iterator[tuple]]) -> None:
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        self._losers = [-1] * max(len(runs), 1)
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, a: int, b: int) -> bool:
        """Whether run a goes before run b; a run that has ended goes last."""
        if self._heads[a] is None or self._heads[b] is None:
            return self._heads[b] is None and (self._heads[a] is not None or a < b)
        return (self._heads[a], a) < (self._heads[b], b)

    def _play(self, run: int) -> None:
        node = (run + len(self._runs)) // 2
        while node:
            if self._losers[node] == -1:
                self._losers[node] = run
                return
            if self._beats(self._losers[node], run):
                run, self._losers[node] = self._losers[node], run
            node //= 2
        self._losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self._runs and (head := self._heads[run := self._losers[0]]) is not None:
            yield head
            self._heads[run] = next(self._runs[run], None)
            self._play(run)


def capture_histories(captures: DataFrame) -> DataFrame:
    """The captures with all columns, ordered by URL key, time and id over all partitions."""
    key = ["url_key", "captured_at", "page_id"]
    columns = captures.columns
    order = [columns.index(name) for name in key]
    runs = stored(captures.sortWithinPartitions(*key).withColumn("run", F.spark_partition_id()), "capture-runs")
    ranges = runs.count() // RANGE_CAPTURES + 1

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        rows = pa.Table.from_batches(parts).combine_chunks()
        keys = list(zip(*[[(x is not None, x) for x in rows.column(i).to_pylist()] for i in order], range(len(rows))))
        run = rows.column("run").to_numpy()
        bounds = [0, *[i for i in range(1, len(run)) if run[i] != run[i - 1]], len(run)]
        keys = [tuple(part if part[0] else (False, 0) for part in key[:3]) + key[3:] for key in keys]
        tree = LoserTree([iter(keys[a:b]) for a, b in zip(bounds, bounds[1:])])
        yield from rows.take(pa.array([row[3] for row in tree], pa.int64())).select(columns).combine_chunks().to_batches()

    dealt = runs.repartitionByRange(ranges, *key).sortWithinPartitions("run", *key)
    return dealt.mapInArrow(merge, captures.schema)
