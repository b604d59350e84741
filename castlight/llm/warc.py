"""Web archives: pages written as WARC files, read back, and indexed in one global order.

Of pages with equal payloads only the first keeps its payload; the others are stored as
revisits that refer to it. Every record is a gzip member of its own, so it can be read alone.

The index is built from the archives themselves. Each archive gives a run of captures, sorted
by URL key and time. Runs are cut at common bounds, and the pieces between two bounds are
merged by a tree of losers, so the parts of the index follow one another without overlap.
The bounds hold times and ids too, which splits even a single URL with very many captures.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from hashlib import sha1
from itertools import islice, pairwise
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlight.llm.corpus import fresh_folder, stored

ARCHIVE_BYTES = 256 << 20    # of compressed records, after which a task starts a new archive
PART_CAPTURES = 500_000      # in a part of the index, about
BOUNDS_FROM = 32             # sampled captures for each bound
RUN_CAPTURES = 20_000        # sorted together
_TEXTS = ("url_key", "url", "record_type", "payload_digest", "archive")
_NUMBERS = ("at", "page_id", "refers_to", "payload_bytes", "offset", "length")
_CAPTURE = ", ".join([f"{name}: string" for name in _TEXTS] + [f"{name}: long" for name in _NUMBERS])
_RUN = pa.list_(pa.struct([(name, pa.string()) for name in _TEXTS]
                          + [(name, pa.int64()) for name in _NUMBERS]))
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_BREAKS = re.compile(r"[\x00-\x20\x7f]")


def url_key(url: str) -> str:
    """Sort-friendly form of an address: host labels from the top level down, then the path.

    Scheme, ``www``, user, default port, fragment and letter case do not count.
    """
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:  # no address at all
        return url.lower()
    labels = host.removeprefix("www.").split(".")
    place = ",".join(reversed(labels)) + (f":{port}" if port not in (None, 80, 443) else "")
    query = f"?{parts.query}" if parts.query else ""
    return f"{place}){parts.path or '/'}{query}".lower()


def digest(payload: bytes) -> str:
    """SHA-1 in base 32, as web archives write it."""
    return b32encode(sha1(payload).digest()).decode()


def _record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode()
                         + block + b"\r\n\r\n", 1, mtime=0)


def _capture_record(page: dict) -> bytes:
    """One page's record; a page with ``first`` refers to that one and leaves its payload out."""
    payload, first = page["payload"] or b"", page["first"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<urn:capture:{page['row']}:{_number(page['page_id'])}>",
        "WARC-Date": (_EPOCH + timedelta(microseconds=page["at"])).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "WARC-Target-URI": _BREAKS.sub(lambda c: f"%{ord(c.group()):02X}", page["url"] or ""),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{b32encode(page['sha1']).decode()}"}
    if first:
        fields |= {"WARC-Profile": _REVISIT, "WARC-Refers-To":
                   f"<urn:capture:{first['row']}:{_number(first['page_id'])}>"}
    return _record(fields, http if first else http + payload)


def _number(page_id: int | None) -> str:
    return "" if page_id is None else str(page_id)


def _page_of(record_id: str | None) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2] if record_id else ""
    return int(number) if number else None


def _members(source: io.RawIOBase) -> Iterator[tuple[int, int, bytes]]:
    """``offset, length, record`` of each gzip member of a file, one in memory at a time."""
    start, held = 0, b""
    while held := held or source.read(1 << 16):
        machine, parts, length = zlib.decompressobj(31), [], 0
        while not machine.eof:
            if not held:
                raise EOFError(f"the record at {start} ends early")
            parts.append(machine.decompress(held))
            length += len(held) - len(machine.unused_data)
            held = machine.unused_data if machine.eof else source.read(1 << 16)
        yield start, length, b"".join(parts)
        start += length


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def _capture(archive: str, offset: int, length: int, record: bytes) -> dict | None:
    """The index entry of a record; none for records that hold no page."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    said = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and digest(payload) != said:
        raise ValueError(f"{archive} at {offset}: the payload does not match its digest")
    url = fields.get("warc-target-uri", "")
    return {
        "url_key": url_key(url), "url": url, "record_type": fields["warc-type"],
        "at": (datetime.fromisoformat(fields["warc-date"]) - _EPOCH) // timedelta(microseconds=1),
        "page_id": _page_of(fields["warc-record-id"]),
        "refers_to": _page_of(fields.get("warc-refers-to")),
        "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": said,
        "archive": archive, "offset": offset, "length": length}


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", time_col: str | None = None,
                   least_revisit: int = 0) -> tuple[str, DataFrame]:
    """Write one record for each page; the folder, and ``archive`` names of what was written.

    Of pages with equal payloads of at least ``least_revisit`` bytes the one with the smallest
    id is a response and the others are revisits. Null payloads count as empty. Without
    ``time_col``, and where it is null, the start of 1970 stands for the time. Rows that repeat
    an id are captures of their own; those without an id come after all others.
    """
    spark = pages.sparkSession
    folder = fresh_folder(spark, "warc")
    when = F.col(time_col).cast("timestamp") if time_col else F.lit(None).cast("timestamp")
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = stored(pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.unix_micros(when), F.lit(0)).alias("at"),
        payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
        .withColumn("row", F.monotonically_increasing_id()), "warc")
    known = rows.where(F.octet_length("payload") >= least_revisit).select("sha1", "page_id", "row")
    # Counting and choosing combine inside the tasks; only payloads seen twice meet again.
    first = (known.groupBy("sha1").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "row")).alias("first"),
        F.count(F.lit(1)).alias("n")).where("n > 1").select("sha1", "first.page_id", "first.row"))
    revisits = (known.select("sha1", F.col("row").alias("of")).join(first, "sha1")
                .where("of != row").select(F.col("of").alias("row"),
                                           F.struct("page_id", "row").alias("first")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, names, size = None, [], 0
        few = (batch.slice(at, 100) for batch in batches for at in range(0, len(batch), 100))
        for page in (page for batch in few for page in batch.to_pylist()):
            if out is None:
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                out, size = store.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
            record = _capture_record(page)
            out.write(record)
            size += len(record)
            if size >= ARCHIVE_BYTES:
                out = out.close()
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["archive"])

    return folder, stored(rows.join(revisits, "row", "left").mapInArrow(run, "archive string"), "warc")


class LoserTree:
    """The least head of many sorted runs; every inner node remembers who lost there."""

    def __init__(self, runs: list[Iterator]):
        self._runs = runs
        self._heads = [next(run, None) for run in runs]
        self._losers = [0] * len(runs)
        self._winner = self._play(1) if runs else 0

    def _beats(self, one: int, other: int) -> bool:
        a, b = self._heads[one], self._heads[other]
        return b is None or (a is not None and a <= b)

    def _play(self, node: int) -> int:
        n = len(self._runs)
        if node >= n:
            return node - n
        left, right = self._play(2 * node), self._play(2 * node + 1)
        winner, self._losers[node] = (left, right) if self._beats(left, right) else (right, left)
        return winner

    def __iter__(self) -> Iterator:
        while self._runs and (least := self._heads[self._winner]) is not None:
            yield least
            winner = self._winner
            self._heads[winner] = next(self._runs[winner], None)
            node = (winner + len(self._runs)) // 2
            while node:  # only the matches on the way up are played again
                if self._beats(self._losers[node], winner):
                    winner, self._losers[node] = self._losers[node], winner
                node //= 2
            self._winner = winner


def _order(capture: dict) -> tuple:
    return (capture["url_key"], capture["at"], capture["page_id"] is None,
            capture["page_id"] or 0, capture["archive"], capture["offset"])


def _sorted_runs(folder: str, archives: DataFrame) -> DataFrame:
    """``captures``: those of each archive in order, up to ``RUN_CAPTURES`` to a row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pa.fs.FileSystem.from_uri(folder)
        for archive in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_stream(f"{root}/{archive}", compression=None) as source:
                found = (_capture(archive, *member) for member in _members(source))
                found = (capture for capture in found if capture is not None)
                while held := sorted(islice(found, RUN_CAPTURES), key=_order):
                    yield pa.RecordBatch.from_arrays([pa.array([held], _RUN)], ["captures"])

    return archives.repartition(max(1, archives.count())).mapInArrow(
        run, f"captures array<struct<{_CAPTURE}>>")


def _bounds(runs: DataFrame, part_captures: int) -> list[tuple]:
    """Places in the order that cut the captures into parts of about equal size."""
    n = runs.agg(F.sum(F.size("captures"))).first()[0] or 0
    parts = -(-n // part_captures)
    if parts < 2:
        return []
    chance = F.pmod(F.xxhash64("c.archive", "c.offset"), F.lit(n))
    some = (runs.select(F.explode("captures").alias("c")).where(chance < parts * BOUNDS_FROM)
            .select("c.url_key", "c.at", "c.page_id", "c.archive", "c.offset"))
    found = sorted(_order(row.asDict()) for row in some.collect())
    return [found[len(found) * i // parts] for i in range(1, parts)] if found else []


def capture_index(folder: str, archives: DataFrame,
                  part_captures: int = PART_CAPTURES) -> DataFrame:
    """The captures in ``archives`` of ``folder``, by URL key, time and page id.

    ``part`` and ``place`` number the parts of the index and the rows in each: in their order
    the rows give every address its capture history. A payload that does not match its digest
    fails the job.
    """
    runs = stored(_sorted_runs(folder, archives), "warc")
    bounds = _bounds(runs, part_captures)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch.column(0)):
            captures = run.as_py()
            at = [0, *(bisect_left(captures, b, key=_order) for b in bounds), len(captures)]
            pieces = [(part, captures[a:b]) for part, (a, b) in enumerate(pairwise(at)) if a < b]
            parts, pieces = zip(*pieces)
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(pieces, _RUN)],
                                             ["part", "captures"])

    def merge(group: pa.Table) -> pa.Table:
        heads = [((_order(c), c) for c in run.as_py()) for run in group.column("captures")]
        merged = pa.array([capture for _, capture in LoserTree(heads)], _RUN.value_type)
        table = pa.Table.from_struct_array(merged)
        return (table.append_column("part", pa.array([group["part"][0].as_py()] * len(table), pa.int32()))
                .append_column("place", pa.array(range(len(table)), pa.int64())))

    return (runs.mapInArrow(cut, f"part int, captures array<struct<{_CAPTURE}>>").groupBy("part")
            .applyInArrow(merge, f"{_CAPTURE.replace(':', '')}, part int, place long")
            .withColumn("at", F.timestamp_micros("at")).withColumnRenamed("at", "captured_at"))
