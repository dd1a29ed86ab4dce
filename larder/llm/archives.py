"""Write pages as WARC archives and read archives back in parallel."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.shared import materialise

VERSION = "WARC/1.1\r\n"
BREAK = "\r\n"
#: Shorter payloads are stored again each time; a reference would save nothing.
LEAST_BYTES = 100
#: Up to so many repeated payloads are looked up in memory (about 30 MB); more are joined.
LOOKED_UP = 200_000
#: Bytes of an archive that one task reads.
RANGE = 16 << 20
#: Bytes read at a time until a record's header has ended.
HEADER = 1 << 16
#: Tasks that read archives; with more ranges, a task reads several.
TASKS = 20_000

RECORD = (
    "type string, record string, refers_to string, uri string, digest string, full_bytes long, payload binary, path string, offset long"
)


def write_archives(pages: DataFrame, path: str, written: datetime | None = None) -> None:
    """Write one WARC record for each row of (page_id, url, html) to the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty. Where payloads of LEAST_BYTES or
    more are equal, that with the smallest page_id is stored and the others become revisits of
    it, without payload. Rows that repeat that page_id are stored too. Each task writes one
    archive through Spark's own writer, so retried tasks leave no partial files.
    """
    body = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", body.alias("html"), F.octet_length(body).alias("size"), F.sha2(body, 256).alias("digest"))
    repeated = materialise(
        pages.where(F.col("size") >= LEAST_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and first_id is not null")
        .select("digest", "first_id"),
        "repeated",
    )
    pages = pages.join(F.broadcast(repeated) if repeated.count() <= LOOKED_UP else repeated, "digest", "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull(), F.lit(False))

    def name(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), "size", F.lit(BREAK * 2)
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    date = (written or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("first_id"))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
    ]
    record = F.concat(F.lit(VERSION), F.concat_ws(BREAK, *fields), F.lit(BREAK * 2), block)
    pages.select(record.alias("value")).write.option("lineSep", BREAK * 2).text(path)


def _open(path: str):
    """A file of any store that Arrow knows, by the path Spark lists it under."""
    from urllib.parse import unquote

    from pyarrow import fs

    store, name = (fs.LocalFileSystem(), unquote(re.sub("^file:/+", "/", path))) if path.startswith("file:") else fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _header(file, raw: bytearray, at: int = 0) -> tuple[dict[bytes, bytes], int] | None:
    """Fields and size of the record header at ``at`` in ``raw``, or nothing if there is none.

    A header may be of any length: ``raw`` is read on from ``file`` until one has ended.
    """
    seen = at
    while (end := raw.find(b"\r\n\r\n", seen)) < 0:
        seen = max(at, len(raw) - 3)
        more = file.read(HEADER)
        if not more:
            return None
        raw += more
    if not raw.startswith(VERSION.encode(), at):
        return None
    fields = {}
    for line in bytes(raw[at:end]).split(b"\r\n")[1:]:
        key, _, value = line.partition(b":")
        fields[key.strip().lower()] = value.strip()
    return (fields, end + 4 - at) if fields.get(b"content-length", b"").isdigit() else None


def candidates(path: str, begin: int, end: int) -> list[tuple[int, int]]:
    """(start, exit) for whatever looks like a record that starts in a range of an archive.

    ``exit`` is where following the records' lengths from ``start`` leaves the range. Payloads
    may hold text that looks like a record, so a start alone proves nothing. A chain that leads
    to no record has exit -1.
    """
    nexts, magic = {}, VERSION.encode()
    with _open(path) as file:
        file.seek(begin)
        raw = bytearray(file.read(end - begin + len(magic)))
        at = raw.find(magic)
        while 0 <= at < end - begin:
            if header := _header(file, raw, at):
                nexts[begin + at] = begin + at + header[1] + int(header[0][b"content-length"]) + 4
            at = raw.find(magic, at + 1)
    exits: dict[int, int] = {}
    for start in sorted(nexts, reverse=True):
        after = nexts[start]
        exits[start] = after if after >= end else exits.get(after, -1)
    return sorted(exits.items())


def records(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records from ``start``, which must be one, to the last that starts before ``end``."""
    with _open(path) as file:
        size = file.size()
        while start < min(end, size):
            file.seek(start)
            fields, header = _header(file, bytearray())
            length = int(fields[b"content-length"])
            file.seek(start + header)
            block = file.read(length)
            http, _, payload = block.partition(b"\r\n\r\n") if fields.get(b"content-type", b"").startswith(b"application/http") else (b"", b"", block)
            full = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
            text = [fields.get(k, b"").decode("utf-8", "replace") or None for k in (b"warc-type", b"warc-record-id", b"warc-refers-to", b"warc-target-uri", b"warc-payload-digest")]
            yield (*text, int(full[1]) if full else len(payload), payload, path, start)
            start += header + length + 4


def record_starts(path_ranges: DataFrame, most_ranges: int) -> DataFrame:
    """(path, start): the first true record of every range of (path, begin, end) that has one.

    Tasks find candidates and where their chains leave the range. A candidate is a record only
    if the chain from the archive's first byte reaches it. Pointer jumping finds those: each
    step doubles how many ranges a pointer crosses, so the steps grow with the logarithm of
    an archive's ranges.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, begin, end in zip(batch["path"], batch["begin"], batch["end"], strict=True):
                found = candidates(path, begin, end)
                yield pd.DataFrame({"path": path, "start": [s for s, _ in found], "exit": [e for _, e in found]})

    found = materialise(path_ranges.mapInPandas(find, "path string, start long, exit long"), "candidates")
    entered = found.select("path", F.col("exit").alias("start")).distinct()
    pointers = found.join(entered, ["path", "start"], "left_semi").unionByName(found.where("start = 0")).distinct()
    reached = found.where("start = 0").select("path", "start")
    known = pointers.select("path", "start")
    for _ in range((most_ranges - 1).bit_length()):
        ahead = pointers.select("path", F.col("start").alias("exit"), F.col("exit").alias("next"))
        step = reached.join(pointers, ["path", "start"]).select("path", F.col("exit").alias("start"))
        reached = materialise(reached.unionByName(step.join(known, ["path", "start"], "left_semi")).distinct(), "reached")
        pointers = materialise(pointers.join(ahead, ["path", "exit"]).select("path", "start", F.col("next").alias("exit")), "pointers")
    return reached


def read_archives(spark, path: str, range_bytes: int = RANGE) -> DataFrame:
    """Every record of the uncompressed WARC archives under ``path``.

    Columns: type, record and refers_to (record ids), uri, digest, full_bytes (of the payload,
    also where a revisit leaves it out), payload, path and offset. Large archives are read by
    many tasks, which rely only on records that ``record_starts`` has verified. Headers may have any length.
    """
    listed = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    most, count = listed.agg(F.max("length"), F.sum(F.ceil(F.col("length") / range_bytes))).first()
    tasks = max(1, min(count or 0, TASKS))  # a number, or Spark would merge the short list of ranges into one task
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = listed.select("path", "length", begins.alias("begin"))
    ranges = ranges.select("path", "begin", F.least("length", F.col("begin") + range_bytes).alias("end")).repartition(tasks, "path", "begin")
    starts = record_starts(ranges, 1 + (most or 0) // range_bytes).repartition(tasks, "path", "start")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, start in zip(batch["path"], batch["start"], strict=True):
                rows, held = [], 0
                for row in records(name, start, (start // range_bytes + 1) * range_bytes):
                    rows.append(row)
                    held += len(row[6])
                    if held > 4 << 20:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = [field.split()[0] for field in RECORD.split(", ")]
    return starts.mapInPandas(read, RECORD)
