"""WARC archives that store each payload once.

Headers alone are grouped by payload digest: one page of each group is the
response, the others become revisit records that refer to it. Pages are then
written with fresh headers, revisits without their payload. The archives are
ordinary WARC files, written and committed by Spark's text writer, whose line
separator is the end of a WARC record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_BYTES = 1000

# An archive is read as one value, which must stay below 2 GB.
RECORDS_PER_FILE = 20_000
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload another page already holds.

    ``headers`` has ``page_id``, ``digest`` and ``bytes``. Of equal payloads of
    at least ``least_bytes`` the page with the largest id is the original.
    """
    large = headers.where(F.col("bytes") >= least_bytes)
    originals = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    return large.join(originals, "digest").where(F.col("page_id") < F.col("refers_to")).select("page_id", "digest", "refers_to").distinct()


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def header(name: str, value: Column | str) -> Column:
    """A header line; null if its value is null."""
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value)


def warc_record(page_id: Column, url: Column, html: Column, refers_to: Column) -> Column:
    """The whole record of a page, without the two line ends behind it."""
    line = "\r\n"
    revisit = refers_to.isNotNull()
    http = F.concat_ws(
        line, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
        header("Content-Length", F.octet_length(html).cast("string")), F.lit(line),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, html))
    return F.concat_ws(
        line, F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(page_id)),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace(url, r"\s", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(html))),
        header("WARC-Refers-To", record_id(refers_to)),
        F.when(revisit, header("WARC-Profile", REVISIT_PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response"),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit(""), block,
    )


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write every page to gzipped WARC files in the new folder ``path``, equal payloads once.

    A null page body is an empty payload; a null address has no target
    header. Rows that repeat an id are records of their own and refer alike.
    An empty table gives a folder without records. Other columns are ignored.
    """
    html = F.coalesce(html_col, F.lit(""))
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"))
    headers = own.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("bytes"))
    again = revisits(headers).withColumnsRenamed({"page_id": "revisit_id", "digest": "revisit_digest"})
    marked = own.join(again, (F.col("page_id") == F.col("revisit_id")) & (F.sha1("html") == F.col("revisit_digest")), "left")
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"), F.col("refers_to"))
    marked.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parsed_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an open archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError("the archive ends within a record")
        yield headers, block


def page_number(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``: page id, address, payload size, digest, type, what it refers to, payload.

    A response's digest and size are taken from its payload and must agree
    with its headers; a revisit has no payload, and its headers state them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer()
                packed = data[:2].to_pybytes() == b"\x1f\x8b"
                stream = pa.BufferReader(data)
                rows: list[tuple] = []
                size = 0
                for headers, block in parsed_records(io.BufferedReader(gzip.GzipFile(fileobj=stream) if packed else stream)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = headers["warc-payload-digest"].removeprefix("sha1:")
                    length = int(http.lower().partition(b"content-length:")[2].split()[0])
                    response = headers["warc-type"] == "response"
                    if response and (length, stated) != (len(payload), hashlib.sha1(payload).hexdigest()):
                        raise ValueError(f"damaged payload: {headers['warc-record-id']}")
                    rows.append((
                        page_number(headers.get("warc-record-id")), headers.get("warc-target-uri"), length, stated,
                        headers["warc-type"], page_number(headers.get("warc-refers-to")), payload.decode() if response else None,
                    ))
                    size += len(block)
                    if size > 8_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
    )
