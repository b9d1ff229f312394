"""WARC archives of web pages: writing captures, and assembling them from an archive's records.

A capture is a transaction of three records: the response, or a revisit that points to an earlier
response with the same payload, and a request and a metadata record that name it in their
WARC-Concurrent-To field. Archives are written by Spark's text writer and read as binary files, so
any file system that Spark knows will do, and lost tasks are simply repeated.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperfeed.operators.joins import broadcast_if_small

#: Smaller payloads are always stored: a revisit record would hardly be shorter.
MIN_REVISIT_BYTES = 1000
#: Records end with two line breaks, which the text writer puts after each line.
LINE, END = "\r\n", "\r\n\r\n"
RECORDS_PER_FILE = 5000
#: How much of an archive is unpacked at once, and how many bytes of payload go to Spark together.
UNPACKED_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2024-01-01T00:00:00Z"


def _record(kind: Column | str, record_id: Column, url: Column, content_type: str, more: list[Column], block: Column) -> Column:
    """One record without the line breaks that end it; header fields that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">")),
        F.lit(f"WARC-Date: {DATE}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"[\r\n]", "")),
        F.lit(f"Content-Type: {content_type}"),
        *more,
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws(LINE, *fields), F.lit(END), block)


def write_captures(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> None:
    """Write three records for every row of ``pages`` to gzipped archives in the new folder ``path``.

    Of rows with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the largest
    id holds the payload and the others revisit it. A null payload is written as an empty one and a
    null URL leaves its field out. Ids must be set; rows that repeat an id and its payload are
    captures of their own.
    """
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload")
    )
    rows = rows.withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    large = F.octet_length("payload") >= MIN_REVISIT_BYTES
    kept = (
        rows.where(large)
        .groupBy("digest")
        .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("digest").alias("_digest"), "kept")
    )
    rows = rows.join(broadcast_if_small(kept), large & (F.col("digest") == F.col("_digest")), "left")
    rows = rows.withColumn("revisit", F.coalesce(F.col("kept") != F.col("id"), F.lit(False)))

    name = lambda kind, of: F.concat(F.lit(f"urn:{kind}:"), of)
    response, url = name("response", F.col("id")), F.col("url")
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <"), response, F.lit(">"))
    headers = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.octet_length("payload"), F.lit(END)
    )
    answer = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        response,
        url,
        "application/http; msgtype=response",
        [
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
            F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: <"), name("response", F.col("kept")), F.lit(">"))),
            F.when(F.col("revisit"), F.lit(f"WARC-Profile: {PROFILE}")),
        ],
        F.when(F.col("revisit"), headers).otherwise(F.concat(headers, "payload")),
    )
    get = F.concat(
        F.lit("GET "), F.coalesce(F.nullif(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^#\r\n]*)", 1), F.lit("")), F.lit("/")), F.lit(f" HTTP/1.1{END}")
    )
    request = _record("request", name("request", F.col("id")), url, "application/http; msgtype=request", [concurrent], get)
    metadata = _record(
        "metadata", name("metadata", F.col("id")), url, "application/warc-fields", [concurrent], F.concat(F.lit("page-id: "), "id")
    )
    rows.select(F.concat_ws(END, answer, request, metadata)).write.option("lineSep", END).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path, compression="gzip")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an archive, gzipped or not.

    The archive is unpacked record by record, so one record's block is all that is held at a time.
    """
    stream = io.BytesIO(data)
    if data[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), UNPACKED_BYTES)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # line breaks between two records
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


RECORD = "type string, record_id string, concurrent_to string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def read_records(spark: SparkSession, path: str, keep_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``path``.

    The payload is what follows the HTTP headers. Its size and SHA-1 are taken from the bytes
    themselves; a revisit has no payload, so there they are those that its headers state. Without
    ``keep_payload`` the bytes are left out, which keeps later joins narrow.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORD.split(", "))])
        plain = lambda value: value and value.strip("<>")
        packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for fields, block in parse_records(content.as_py()):
                    kind, http, payload = fields["warc-type"], b"", block
                    if fields.get("content-type", "").startswith("application/http"):
                        http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    if kind == "revisit":
                        stated = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
                        size, digest = int(stated[0]) if stated else None, fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append(
                        (
                            kind,
                            plain(fields["warc-record-id"]),
                            plain(fields.get("warc-concurrent-to")),
                            plain(fields.get("warc-refers-to")),
                            fields.get("warc-target-uri"),
                            size,
                            digest,
                            payload if keep_payload else None,
                        )
                    )
                    held += len(payload) if keep_payload else 0
                    if len(rows) == 1000 or held >= BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """``response, request, metadata``: one row of nested records for every response or revisit.

    Requests and metadata are joined through their concurrent-to field. A part that an archive
    lacks is null; of several requests of one response the one with the smallest id is taken.
    """
    everything = F.struct(*records.columns)
    captures = records.where(F.col("type").isin("response", "revisit")).select(F.col("record_id").alias("id"), everything.alias("response"))
    for part in ("request", "metadata"):
        found = records.where((F.col("type") == part) & F.col("concurrent_to").isNotNull())
        found = found.groupBy(F.col("concurrent_to").alias("id")).agg(F.min_by(everything, "record_id").alias(part))
        captures = captures.join(found, "id", "left")
    return captures.select("response", "request", "metadata")
