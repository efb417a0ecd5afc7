"""WARC archives of web pages, written with an index and read back by byte ranges.

Every task writes its own archive files, each record compressed by itself, and
returns an index row per record: file, offset, length, URL and payload digest.
Only files named by the stored index count, so a task that is run again leaves
nothing wrong behind.  Readers choose records in the index first; their ranges
are sorted, and neighbours are fetched in one read.

Pages with equal payloads are stored once: the largest page_id holds the
response, the others are revisits that refer to it.

Defined results: null html is an empty payload; null page_ids never hold the
response for others; rows that repeat page_id and payload are all responses;
an empty table gives an index without rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignwatch.session import fresh_dir

INDEX = "page_id long, url string, record_type string, refers_to long, path string, offset long, length long, payload_digest string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
FILE_BYTES = 2**30
GAP_BYTES = 2**16
READ_BYTES = 2**23


def store_uri(path: str) -> str:
    """A path of Spark's as the URI that Arrow knows: ``s3a`` is ``s3`` there, and local files have three slashes."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", path))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path of Spark's, and the path within it."""
    return fs.FileSystem.from_uri(store_uri(path))


def page_uri(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def one_line(text: str | None) -> str:
    return re.sub(r"\s+", " ", text or "")


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC 1.1 record; a revisit has the HTTP head only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = not pd.isna(refers_to)
    block = head if revisit else head + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {page_uri(page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {one_line(url)}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        lines += [f"WARC-Refers-To: {page_uri(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    return headers, block.partition(b"\r\n\r\n")[2]


def write_archive(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Writes pages (page_id, url, html) to a new folder of archives; returns their stored index."""
    folder = fresh_dir(pages.sparkSession, "warc")
    open_store(folder)[0].create_dir(open_store(folder)[1])
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("same", F.sha2("payload", 256))
    keys = pages.select("page_id", F.sha2(payload, 256).alias("same"), F.octet_length(payload).alias("n"))
    copies = keys.where(F.col("n") >= min_revisit_bytes).groupBy("same").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(copies.where("n > 1").select("same", "first"), "same", "left")
    rows = rows.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        out, path, at = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, body, refers_to in batch.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                if out is None or at >= file_bytes:
                    if out:
                        out.close()
                    path, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                body = bytes(body)
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                data = gzip.compress(record(page_id, url, body, digest, refers_to, date), 6, mtime=0)
                out.write(data)
                index.append((page_id, url, "response" if pd.isna(refers_to) else "revisit", refers_to, f"{folder}/{path}", at, len(data), digest))
                at += len(data)
            yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})
        if out:
            out.close()

    rows.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, gap_bytes: int = GAP_BYTES, read_bytes: int = READ_BYTES) -> DataFrame:
    """The records of the chosen index rows; a revisit has no payload of its own (null)."""
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = index.select("path", "offset", "length").repartitionByRange(parts, "path", "offset").sortWithinPartitions("path", "offset")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            end = batch.offset + batch.length
            apart = (batch.path != batch.path.shift()) | (batch.offset - end.shift() > gap_bytes)
            full = (batch.length.cumsum() // read_bytes).diff() > 0
            for _, near in batch.groupby((apart | full).cumsum()):
                store, path = open_store(near.path.iloc[0])
                start = int(near.offset.iloc[0])
                with store.open_input_file(path) as f:
                    data = f.read_at(int(near.offset.iloc[-1] + near.length.iloc[-1]) - start, start)
                found = []
                for offset, length in zip(near.offset - start, near.length):
                    headers, payload = parse(gzip.decompress(data[offset:offset + length]))
                    number = lambda name: int(headers[name][10:-1]) if headers.get(name, "<urn:page:>")[10:-1] else None
                    kind = headers["WARC-Type"]
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if kind == "response" and headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                        raise ValueError(f"damaged record at {offset + start} of {near.path.iloc[0]}")
                    found.append((number("WARC-Record-ID"), headers["WARC-Target-URI"], kind, number("WARC-Refers-To"),
                                  headers["WARC-Payload-Digest"][5:], payload if kind == "response" else None))
                yield pd.DataFrame(found, columns=[c.split()[0] for c in RECORDS.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})

    return ranges.mapInPandas(read, RECORDS)
