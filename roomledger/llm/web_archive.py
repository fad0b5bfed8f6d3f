"""Web pages as WARC archives with an index, read back by sorted, merged byte ranges.

Writing yields one index row per record: file, offset, length, URL and payload digest.  Reading takes any selection
of index rows, deals them out by stretches of a file, sorts them by offset and fetches neighbouring records with one
read.  Every record is a gzip member of its own, so it can be read without those before it.

Of pages with equal payloads only one is stored as a ``response``; the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch
from roomledger.llm.shared_files import create_file, open_file

STRETCH_BYTES = 32 << 20
MAX_GAP, MAX_READ = 64 << 10, 8 << 20
_ROWS = 256
_PAGE = "<urn:page:{}>"
_INDEX = "page_id long, file string, offset long, length long, url string, digest string"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
           "payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record; with ``refers_to`` a revisit, which keeps the payload's headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _PAGE.format(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _PAGE.format(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of one record; digest and size of a stored payload are taken from the payload itself."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"

    def page(name: str) -> int | None:
        number = fields.get(name, "None>").removesuffix(">").rpartition(":")[2]
        return None if number == "None" else int(number)

    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
            "payload_bytes": int(http.rpartition(b": ")[2]) if revisit else len(payload),
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html, ...)`` as archives under ``folder`` and return their index.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with the largest page_id is the response.
    A null html is an empty payload; a null URL gives a record without target.  Pages without page_id, and repeated
    rows of the responding page, are responses.  ``date`` is the records' date (``2025-01-31T00:00:00Z``).
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream, offset = None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                if stream is None:
                    name, stream = create_file(folder, ".warc.gz")
                index = []
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                    member = gzip.compress(record(page_id, url, payload, refers_to, date), 6, mtime=0)
                    stream.write(member)
                    index.append({"page_id": page_id, "file": name, "offset": offset, "length": len(member), "url": url,
                                  "digest": payload_digest(payload)})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(index, pa.schema({
                    "page_id": pa.int64(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64(),
                    "url": pa.string(), "digest": pa.string()}))
        if stream is not None:
            stream.close()

    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    copies = (pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.max("page_id").alias("stored"), F.min("page_id").alias("least")).where("least < stored").drop("least"))
    dealt = pages.join(copies, "sha1", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("stored"), F.col("stored")).alias("refers_to"))
    return Scratch(pages.sparkSession, "archives").write(dealt.mapInArrow(write, _INDEX), "index")


def read_records(index: DataFrame) -> DataFrame:
    """The records of the selected rows of an index, as ``(page_id, url, record_type, refers_to, payload_digest,
    payload_bytes, payload)``; ``url`` is percent-encoded as stored, and a revisit has no payload."""
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
                        "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        """Runs of records that one read fetches."""
        last, run = None, []
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if run and (file != last or offset - sum(run[-1]) > MAX_GAP or offset + length - run[0][0] > MAX_READ):
                    yield last, run
                    run = []
                last = file
                run.append((offset, length))
        if run:
            yield last, run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = stream = None
        for file, run in merged(batches):
            if file != name:
                name, stream = file, open_file(file)
            first = run[0][0]
            data = stream.read_at(sum(run[-1]) - first, first)
            for at in range(0, len(run), _ROWS):
                yield pa.RecordBatch.from_pylist(
                    [parsed(gzip.decompress(data[offset - first:offset - first + length])) for offset, length in run[at:at + _ROWS]],
                    schema)

    # A fixed number of tasks: the index rows are so small that adaptive execution would put them all into one.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.select("file", "offset", "length").repartition(tasks, "file", F.expr(f"offset div {STRETCH_BYTES}"))
            .sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD))
