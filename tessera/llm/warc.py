"""WARC archives of web pages: a writer that stores equal payloads once and a reader that splits files."""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"  # a gzip member that uses deflate
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_digest string, "
           "payload_bytes long, payload binary")


def _lines(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def _record(page_id, url, html: bytes, digest: str, refers_to, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP header alone."""
    http = _lines("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(html)})
    block = http if refers_to is not None else http + html
    name = lambda key: f"<{_ID}{'' if key is None else key}>"
    head = _lines("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
        "WARC-Date": date, "WARC-Target-URI": None if url is None else quote(url, safe="/:?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": None if refers_to is None else REVISIT,
        "WARC-Refers-To": None if refers_to is None else name(refers_to),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, common: int = 10_000) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html)`` below ``folder``; return ``path, bytes, records``.

    Of rows with equal payloads (UTF-8 html; null counts as empty), those with the largest ``page_id`` are responses
    and the others revisit it; rows without an id revisit too, unless no equal row has one.  ``folder`` is a URI or
    path that every executor reaches.  A retried task writes a new file, and only files of finished tasks are in the
    returned table, which is checkpointed.  Spaces and control characters in URLs are percent-encoded.  Other
    columns are ignored; an empty table gives no file.

    Payloads that more than one in ``common`` rows hold are fewer than ``common``, so their digests are broadcast and the
    rows spread evenly; the others meet their digest in a join.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, size, records = None, 0, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store, base = FileSystem.from_uri(folder)
                    name = f"pages-{uuid.uuid4()}.warc.gz"
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                member = _record(row.page_id, row.url, row.payload, row.digest, row.refers_to, date)
                out.write(member)
                size, records = size + len(member), records + 1
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size], "records": [records]})

    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    payloads = rows.groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).checkpoint()
    often = F.col("n") * common > (payloads.agg(F.sum("n")).first()[0] or 0)
    many = payloads.filter(often).select("digest", F.struct("newest").alias("many"))
    few = payloads.filter(~often).select(F.col("digest").alias("key"), F.col("newest").alias("few"))
    spread = F.hex(F.xxhash64("page_id", "url"))  # shorter than a digest, so it equals none
    rows = rows.join(F.broadcast(many), "digest", "left")
    rows = rows.withColumn("key", F.when(F.col("many").isNull(), F.col("digest")).otherwise(spread)).join(few, "key", "left")
    newest = F.when(F.col("many").isNull(), F.col("few")).otherwise(F.col("many.newest"))
    refers = F.when(~F.col("page_id").eqNullSafe(newest), newest)
    return (rows.select(F.col("page_id").cast("string"), "url", "payload", "digest", refers.cast("string").alias("refers_to"))
            .mapInPandas(write, "path string, bytes long, records long").checkpoint())


def _members(file, start: int, end: int, block: int) -> Iterator[bytes]:
    """Unpacked WARC records whose gzip member starts in ``[start, end)``, however far they reach beyond it."""
    file.seek(start)
    held, at = file.read(block), start  # held: bytes of the file from offset at
    while at < end:
        found = held.find(MAGIC)
        if found < 0:
            more = file.read(block)
            if not more:
                return
            keep = len(held) - min(len(held), len(MAGIC) - 1)
            held, at = held[keep:] + more, at + keep
            continue
        held, at = held[found:], at + found
        if at >= end:
            return
        unpacker, parts, rest = zlib.decompressobj(31), [], held
        try:
            while not unpacker.eof and rest:
                parts.append(unpacker.decompress(rest))
                if len(parts) == 1 and parts[0] and not b"WARC/1.".startswith(parts[0][:7]):
                    raise zlib.error("a gzip member, but no WARC record")
                used = rest
                rest = b"" if unpacker.eof else file.read(block)
            if not unpacker.eof:
                raise zlib.error("cut off")
        except zlib.error:
            file.seek(at + len(held))
            held, at = held[1:], at + 1
            continue
        left = len(unpacker.unused_data)
        at = file.tell() - left
        held = used[len(used) - left:] or file.read(block)
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    return dict(re.findall(r"(?m)^([^:\r\n]+): ?([^\r\n]*)", head.decode("utf-8", "replace")))


def _parsed(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(key) if (key := fields.get(name, "").strip("<>").removeprefix(_ID)) else None
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(_fields(http)["Content-Length"]),
            payload if fields["WARC-Type"] == "response" else None)


def read_warc(files: DataFrame, split: int = 64 << 20, block: int = 1 << 20) -> DataFrame:
    """Read the records of the archives in ``files(path, bytes)``: see ``RECORDS``.

    Each task takes a byte range of ``split`` bytes, looks for gzip members, accepts those that unpack to a WARC
    header, and reads the records that start inside its range to their end.  ``payload`` is null for revisits, whose
    ``payload_bytes`` and ``payload_digest`` describe the payload they refer to.  No files give an empty result.
    """
    def read(ranges: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in RECORDS.split(", ")]
        table = lambda rows: pd.DataFrame(rows, columns=columns, dtype=object).astype(
            {"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
        for batch in ranges:
            for path, start, end in batch.itertuples(index=False):
                store, name = FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for record in _members(file, start, end, block):
                        rows.append(_parsed(record))
                        held += len(record)
                        if held > 16 * block:
                            yield table(rows)
                            rows, held = [], 0
                if rows:
                    yield table(rows)

    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split).cast("long")))
    ranges = files.filter("bytes > 0").select("path", starts.alias("start"), "bytes").select(
        "path", "start", F.least(F.col("start") + split, "bytes").alias("end"))
    # One task for each range: the rows are too small for Spark to see that they stand for much work.
    return ranges.repartition(max(1, min(ranges.count(), 20_000))).mapInPandas(read, RECORDS)
