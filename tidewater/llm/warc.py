"""Web archives (WARC 1.1) written in shards and read back.

Pages are cut into ranges of their ids by size, so the same pages always make the
same files. Each range is written by one task, in order, a gzip member per record,
and a new file starts when the compressed size reaches a limit. A file is written
under a temporary name and renamed when complete. The manifest, written last, lists
the files that count: those of a failed job are in none.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewater import paths

#: Equal parts of the id range that are weighed to cut it into shards.
INTERVALS = 4096
MANIFEST = "file string, records long, bytes long, sha256 string"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that driver and executors share, and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder) if ":" in folder else f"file://{folder}")


def _uri(url: str) -> str:
    return url if re.fullmatch(r"[!-~]+", url) else quote(url, safe=":/?#[]@!$&'()*+,;=%~")


def _record(page: str, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    name = lambda x: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{x}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    sha1 = lambda raw: "sha1:" + base64.b32encode(raw).decode()
    head = {
        "WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": name(page if first is None else f"{page} {digest} again"), "WARC-Date": date,
        "WARC-Target-URI": _uri(url) if url else f"urn:page:{page}", "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": sha1(bytes.fromhex(digest)), "WARC-Block-Digest": sha1(hashlib.sha1(block).digest()), "X-Page-ID": page,
    }
    if first is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": name(first), "X-Refers-To-Page-ID": first}
    head["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, *, key: str = "page_id", url: str = "url", html: str = "html", revisit_bytes: int = 1000,
          file_bytes: int = 16 << 20, shard_bytes: int = 64 << 20, level: int = 2, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row to ``folder``, new and shared by all executors,
    and returns the manifest.

    Of the rows with equal payloads of ``revisit_bytes`` or more, one with the
    largest id is a response, and the others revisit it. Ids are integers; rows
    without one come first, carry an empty id, and are responses if no equal has one. NULL html is an
    empty payload, NULL urls become ``urn:page:`` and the id.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "utf-8")
    rows = pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), body.alias("payload"), F.sha1(body).alias("digest"), F.octet_length(body).alias("size"))
    run = paths.new_run_dir(pages.sparkSession, "archive")
    small = paths.materialise(rows.select("id", "digest", "size"), run, "digests")
    again = small.where(F.col("size") >= revisit_bytes).groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = paths.materialise(again.select("digest", "first"), run, "repeats")

    # The parts are few whatever the table's size, so their weights fit the driver.
    low, high = small.agg(F.min("id"), F.max("id")).first()
    low, step = (low or 0), max(1, -(-((high or 0) - (low or 0) + 1) // INTERVALS))
    part = F.coalesce(F.floor((F.col("id") - low) / step), F.lit(0)).cast("int")
    weights = dict(small.groupBy(part.alias("part")).agg(F.sum("size")).collect())
    total, shard_of = 0, []
    for p in range(INTERVALS):
        shard_of.append(total // shard_bytes)
        total += weights.get(p, 0)
    shards = shard_of[-1] + 1
    shard = F.element_at(F.array(*map(F.lit, shard_of)), part + 1)
    rows = rows.join(F.broadcast(again) if again.count() <= 1_000_000 else again, "digest", "left").withColumn("shard", shard)
    rows = rows.repartitionById(shards, "shard").sortWithinPartitions("shard", "id", "digest", "url")

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, current, done, part, last = None, None, [], 0, None

        def close():
            out.close()
            store.move(f"{root}/{temporary}", f"{root}/{current[0]}")
            done.append((*current[:3], current[3].hexdigest()))

        for batch in batches:
            for page, link, payload, digest, first, shard in zip(*(batch[c] for c in ("page", "url", "payload", "digest", "first", "shard"))):
                page, link, first = (x if isinstance(x, str) else None for x in (page, link, first))
                # Of rows that share the largest id too, the first in order is the response.
                refers = None if page == first and (page, digest) != last else first
                last = (page, digest)
                if out is not None and (current[2] >= file_bytes or current[4] != shard):
                    part = part + 1 if current[4] == shard else 0
                    close()
                    out = None
                if out is None:
                    temporary = f"_temporary-{uuid.uuid4().hex}"
                    current = [f"part-{shard:05d}-{part:05d}.warc.gz", 0, 0, hashlib.sha256(), shard]
                    out = store.open_output_stream(f"{root}/{temporary}", compression=None)
                pack = zlib.compressobj(level, zlib.DEFLATED, 31)
                data = pack.compress(_record(page or "", link, payload, digest, refers, date)) + pack.flush()
                out.write(data)
                current[1] += 1
                current[2] += len(data)
                current[3].update(data)
        if out is not None:
            close()
        yield pd.DataFrame(done, columns=["file", "records", "bytes", "sha256"])

    listed = rows.select(F.col("id").cast("string").alias("page"), "url", "payload", "digest", F.col("first").cast("string").alias("first"), "shard").mapInPandas(save, MANIFEST)
    return paths.materialise(listed, folder, "_manifest")


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """page_id, url, record_type, payload_digest (lower-case hex), payload_bytes,
    refers_to and payload (NULL for revisits, or without ``payloads``) of every record
    of the files in the manifest. Digests are checked: a damaged file fails the job."""
    manifest = spark.read.schema(MANIFEST).parquet(paths.join(folder, "_manifest"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "content").join(manifest, "file")

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content, sha256 in zip(batch["file"], batch["content"], batch["sha256"]):
                if hashlib.sha256(content).hexdigest() != sha256:
                    raise ValueError(f"{file} differs from its manifest")
                out = []
                for record in _members(content):
                    out.append(_parse(record, payloads))
                    if len(out) == 500:
                        yield pd.DataFrame(out)
                        out = []
                if out:
                    yield pd.DataFrame(out)

    return files.select("file", "content", "sha256").mapInPandas(
        parse, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def _members(content: bytes, step: int = 1 << 15) -> Iterator[bytes]:
    """The gzip members of a file. They are fed in small parts, since what a member
    leaves over is copied."""
    view, at = memoryview(content), 0
    while at < len(view):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at >= len(view):
                raise ValueError("the last record is cut off")
            parts.append(member.decompress(view[at:at + step]))
            at += step
        at = min(at, len(view)) - len(member.unused_data)
        yield b"".join(parts)


def _parse(record: bytes, payloads: bool = True) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its digest")
    number = lambda name: int(fields[name]) if fields.get(name) else None
    return {"page_id": number("X-Page-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "refers_to": number("X-Refers-To-Page-ID"), "payload": payload if response and payloads else None}
