"""Web archives (WARC) of crawled pages and their capture index.

Pages are written as WARC records into archive files; a page whose payload was
stored before becomes a revisit of that record.  Reading the archives gives one
locally sorted run of captures per file and key range.  Each range merges its
runs with a loser tree, so the whole index is in order of URL key and time.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decklens.llm.files import read_files, write_files
from decklens.workspace import run_folder

#: Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 16 << 20
#: Key ranges are drawn from about this many URLs.
SAMPLE_KEYS = 10_000
CAPTURES_PER_RANGE = 100_000
CAPTURED_AT = "1970-01-01T00:00:00Z"
RECORD_ID = "<urn:page:%d>"
#: Fields of the capture index; the first three are its order.
CAPTURE = {"url_key": "string", "captured_at": "string", "page_id": "long", "url": "string", "record_type": "string", "refers_to": "long",
           "payload_bytes": "long", "payload_digest": "string", "record_offset": "long", "file": "string"}
FIELDS = list(CAPTURE)
ORDER = itemgetter(0, 1, 2)


def url_key(url: str | None) -> str:
    """Sort key that keeps a site's pages together: the host's parts from last to first,
    then the path, in lower case; empty for a null URL."""
    found = re.match(r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)(?::\d*)?([^#]*)", url or "", re.I | re.S)
    host, path = found.groups()
    return (",".join(reversed(host.split("."))) + ")" + (path or "/")).lower() if url else ""


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, captured_at: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, which states the payload's length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": RECORD_ID % page_id, "WARC-Date": captured_at,
              "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None, "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Refers-To": None if refers_to is None else RECORD_ID % refers_to,
              "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + b"\r\n\r\n"


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of every record of an archive file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in content[at:end].decode().split("\r\n")[1:])
        stop = end + 4 + int(fields["Content-Length"])
        yield at, fields, content[end + 4:stop]
        at = stop + 4


def capture(offset: int, fields: dict[str, str], block: bytes, file: str) -> tuple:
    """Index entry of one record; a stored payload's length and digest are taken from the payload itself."""
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(re.search(r"(-?\d+)>", fields[name])[1]) if name in fields else None
    refers_to = number("WARC-Refers-To")
    if refers_to is None:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    else:
        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
    url = fields.get("WARC-Target-URI")
    return url_key(url), fields["WARC-Date"], number("WARC-Record-ID"), url, fields["WARC-Type"], refers_to, size, digest, offset, file


def merge_runs(runs: Iterable[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node holds the run that lost
    there, so the next entry costs one comparison per level."""
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    size = len(runs)
    if not size:
        return

    def before(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and ORDER(heads[a]) <= ORDER(heads[b])

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if size > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + size) // 2
        while node:
            if before(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, captured_at: str = CAPTURED_AT) -> None:
    """Write one record per page into WARC files of about ``FILE_BYTES``.

    Of equal payloads of ``MIN_REVISIT_BYTES`` or more, the page with the smallest id is
    the response that the others revisit.  Those pages are found on digests alone."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = (pages.where("page_id is not null").select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
             .withColumn("digest", F.sha2("html", 256)))
    digests = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    # the id as text: a long column with nulls would lose digits on its way to pandas
    revisits = digests.join(first, "digest").where("page_id <> first").select("page_id", "digest", F.col("first").cast("string").alias("refers_to")).distinct()
    # stored first, so that Spark knows its size and moves no page for a short list
    stored = run_folder(spark, "revisits")
    revisits.write.parquet(stored)

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for page_id, digest, url, payload, refers_to in batch.itertuples(index=False):
                held.append(record(page_id, url, payload.encode(), digest, None if refers_to is None else int(refers_to), captured_at))
                size += len(held[-1])
                if size >= FILE_BYTES:
                    yield pd.DataFrame({"content": [b"".join(held)[:-1]]})  # the sink adds the last line feed
                    held, size = [], 0
        if held:
            yield pd.DataFrame({"content": [b"".join(held)[:-1]]})

    records_of = pages.join(spark.read.parquet(stored), ["page_id", "digest"], "left").select("page_id", "digest", "url", "html", "refers_to")
    write_files(records_of.mapInPandas(compute, "content binary"), folder)


def range_bounds(pages: DataFrame, captured_at: str = CAPTURED_AT) -> list[tuple[str, str, int]]:
    """Sort keys that part the captures into ranges of about ``CAPTURES_PER_RANGE``, from a
    bounded sample.  They hold the page id too, so a URL captured very often is parted as well."""
    rows = pages.count()
    share = min(1.0, SAMPLE_KEYS / max(1, rows))
    drawn = pages.where("page_id is not null").where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000)
    keys = sorted((url_key(r["url"]), captured_at, int(r["page_id"])) for r in drawn.select("url", "page_id").collect())
    ranges = min(len(keys), max(4, -(-rows // CAPTURES_PER_RANGE)))
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)]


def capture_runs(spark: SparkSession, folder: str, bounds: list[tuple[str, str, int]]) -> DataFrame:
    """One row per archive file and key range: ``range`` and the file's captures there, sorted, as one array per field."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                run = sorted((capture(*r, path) for r in records(content)), key=ORDER)
                cuts = [0, *(bisect_left(run, bound, key=ORDER) for bound in bounds), len(run)]
                for i, (start, end) in enumerate(pairwise(cuts)):
                    if start < end:
                        yield pd.DataFrame({"range": i, **{name: [list(values)] for name, values in zip(FIELDS, zip(*run[start:end]))}})

    arrays = ", ".join(f"{name} array<{kind}>" for name, kind in CAPTURE.items())
    return read_files(spark, folder).mapInPandas(compute, f"range int, {arrays}")


def capture_index(spark: SparkSession, pages: DataFrame, captured_at: str = CAPTURED_AT) -> DataFrame:
    """Archive ``pages``, read the archives back and return the captures in order of URL
    key, time and page id, with the file and offset of each record.

    Null and empty html is an empty payload; a null URL sorts first.  Repeated rows are
    archived as often as they occur.  Rows without a page_id have no record id and are
    left out.  An empty table gives no captures; other columns are not read.
    """
    folder = run_folder(spark, "warc")
    write_archives(spark, pages, f"{folder}/archives", captured_at)
    bounds = range_bounds(pages, captured_at)
    capture_runs(spark, f"{folder}/archives", bounds).write.parquet(f"{folder}/runs")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, runs in groupby(rows, key=lambda row: row[0]):
            merged = merge_runs([list(zip(*run[1:])) for run in runs])
            while part := list(islice(merged, 10_000)):
                yield pd.DataFrame(part, columns=FIELDS, dtype="object")

    runs = spark.read.parquet(f"{folder}/runs")
    schema = ", ".join(f"{name} {kind}" for name, kind in CAPTURE.items())
    return runs.repartitionByRange(len(bounds) + 1, "range").sortWithinPartitions("range").mapInPandas(merge, schema)
