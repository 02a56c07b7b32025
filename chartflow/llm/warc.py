"""Write captured pages as WARC archives, and read archives back as one row per capture.

A capture is a transaction of up to three records: the response (or a revisit, when its
payload is stored already), the request, and metadata. The latter two name the first in
``WARC-Concurrent-To``; reading joins them on that identifier.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.sources.scratch import stage

#: Payloads shorter than this are stored again rather than as a revisit.
LEAST_REVISIT_BYTES = 1000
LINE = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = ("record_type string, record_id string, concurrent_to string, refers_to string, "
           "target_uri string, date string, head string, payload binary, payload_bytes long, "
           "payload_digest string")


def _record(kind: Column, record_id: Column, url: Column, block: Column, *more: Column) -> Column:
    """The text of one record without its closing empty lines; ``more`` holds further fields."""
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                         "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "), kind, F.lit(f"{LINE}WARC-Record-ID: "), record_id,
        F.lit(f"{LINE}WARC-Date: "), date, F.lit(f"{LINE}WARC-Target-URI: "), url, *more,
        F.lit(f"{LINE}Content-Length: "), F.octet_length(block).cast("string"),
        F.lit(LINE * 2), block)


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{LINE}{name}: "), value)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a request, a response or revisit, and a metadata record for each row of ``pages``.

    Uses page_id, url and html. Null html is an empty payload, a null url an empty address; line
    breaks in a url are percent-encoded. Of equal payloads of ``LEAST_REVISIT_BYTES`` or more,
    the page with the largest page_id is stored as response and the others revisit it. Rows that
    repeat that page_id are responses too, and so are pages without an id.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    captures = pages.select("page_id", url.alias("url"), html.alias("html"),
                            F.octet_length(html).alias("bytes"), F.sha1(html).alias("digest"))
    kept = stage(captures.filter(F.col("bytes") >= LEAST_REVISIT_BYTES).groupBy("digest")
                 .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("page_id", "url")).alias("kept"))
                 .filter("n > 1 and kept.page_id is not null").select("digest", "kept"), "payloads")

    def name(kind: str, page_id: Column, url: Column) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.coalesce(page_id.cast("string"), F.lit("")),
                        F.lit(f":{kind}:"), F.md5(F.concat(url, F.lit(" "), "digest")), F.lit(">"))

    page_id, address = F.col("page_id"), F.col("url")
    revisit = F.coalesce(F.col("kept.page_id") != page_id, F.lit(False))
    own = name("page", page_id, address)
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"
                          "Content-Length: "), F.col("bytes").cast("string"), F.lit(LINE * 2))
    joined = captures.join(kept, "digest", "left")
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), own, address,
        F.when(revisit, head).otherwise(F.concat(head, "html")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("Content-Type", F.lit("application/http;msgtype=response")),
        F.when(revisit, F.concat(
            _field("WARC-Refers-To", name("page", F.col("kept.page_id"), F.col("kept.url"))),
            _field("WARC-Profile", F.lit(_REVISIT)))).otherwise(""))
    request = _record(
        F.lit("request"), name("request", page_id, address), address,
        F.concat(F.lit("GET "), address, F.lit(f" HTTP/1.1{LINE * 2}")),
        _field("WARC-Concurrent-To", own),
        _field("Content-Type", F.lit("application/http;msgtype=request")))
    metadata = _record(
        F.lit("metadata"), name("metadata", page_id, address), address,
        F.concat(F.lit("payload-length: "), F.col("bytes").cast("string"), F.lit(LINE)),
        _field("WARC-Concurrent-To", own), _field("Content-Type", F.lit("application/warc-fields")))
    (joined.select(F.explode(F.array(response, request, metadata)).alias("value"))
     .write.text(folder, compression="gzip", lineSep=LINE * 2))


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields with lower-case names, block) of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_records(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> DataFrame:
    """The records of the given types in the gzipped archives of a folder.

    For HTTP records ``head`` is the part ahead of the payload. Length and digest (bare SHA-1)
    are those of the payload itself; a revisit has none and gives what its fields state.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content in batch.column("content"):
                with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                    for fields, block in records(stream):
                        kind = fields.get("warc-type")
                        if kind not in kinds:
                            continue
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                        if kind == "revisit":
                            stated = [x.split(b":", 1)[1] for x in head.split(b"\r\n")
                                      if x.lower().startswith(b"content-length:")]
                            size = int(stated[0]) if stated else None
                            digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                        yield (kind, fields.get("warc-record-id"), fields.get("warc-concurrent-to"),
                               fields.get("warc-refers-to"), fields.get("warc-target-uri"),
                               fields.get("warc-date"), head.decode("utf-8", "replace"), payload,
                               size, digest)

    types = [pa.string()] * 7 + [pa.binary(), pa.int64(), pa.string()]
    names = [part.split()[0] for part in _SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += len(row[7]) + 500
            if size > 1 << 22:
                yield _batch(held, types, names)
                held, size = [], 0
        if held:
            yield _batch(held, types, names)

    return (spark.read.format("binaryFile").load(folder).select("content")
            .mapInArrow(read, _SCHEMA))


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit record: capture_id, response, request and metadata.

    Request and metadata are null where no record names the capture; of several that do, the one
    with the least record_id counts. Records that name no capture in the archives are left out.
    """
    rows = read_records(spark, folder, ("response", "revisit"))
    captures = rows.select(F.col("record_id").alias("capture_id"),
                           F.struct(*[c for c in rows.columns if c != "concurrent_to"]).alias("response"))
    record = F.struct("record_id", "target_uri", "date", "head")
    others = (read_records(spark, folder, ("request", "metadata")).filter("concurrent_to is not null")
              .groupBy(F.col("concurrent_to").alias("capture_id"))
              .agg(*[F.min(F.when(F.col("record_type") == kind, record)).alias(kind)
                     for kind in ("request", "metadata")]))
    return captures.join(others, "capture_id", "left")
