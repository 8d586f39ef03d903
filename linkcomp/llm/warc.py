"""Deduplicated WARC archives.

A payload that several records share is stored once, in a ``response`` record;
the others become ``revisit`` records that name it. Which record is which is
settled on digests and ids alone. Archives are written by Spark's text writer,
whose line separator is the end of a WARC record, so they go to any storage
Spark can write to. Reading parses whole files by their records' lengths and
joins revisits back to their responses by payload digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcomp.workspace import fresh_work_dir

#: Records a file holds at most. Files are read whole, one at a time.
RECORDS_PER_FILE = 5000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_KEY = "urn:record:"


def base32_sha1(payload: str | Column) -> Column:
    """The SHA-1 of a payload in upper-case base32, as WARC headers carry it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight digits to the base 32.
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _fields(*fields: tuple[str, Column]) -> Column:
    """Header lines; those with a NULL value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
                      for name, value in fields])


def _uri(key: str) -> Column:
    return F.concat(F.lit(f"<{_KEY}"), F.url_encode(F.col(key).cast("string")), F.lit(">"))


def write_archives(records: DataFrame, path: str, *, key: str = "page_id", url: str = "url",
                   payload: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per row of ``records`` to gzip files in the new folder ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the smallest key is a ``response`` and the others revisit it; a repeated
    row with that key is a ``response`` again. A NULL payload counts as empty, a
    row without a key sorts last and gets a random record id, and a NULL url leaves its
    header out.
    """
    rows = records.select(
        F.col(key).alias("key"), F.regexp_replace(F.col(url).cast("string"), r"[\r\n]", "").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", base32_sha1("payload"))
    firsts = rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("key").alias("first_key"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    # Stored, so that the copies of a very common payload can be split over tasks in the join.
    firsts_path = f"{fresh_work_dir(records.sparkSession, 'payloads')}/repeated"
    firsts.write.parquet(firsts_path)
    placed = rows.join(records.sparkSession.read.parquet(firsts_path), "digest", "left")
    revisits = F.col("n").isNotNull() & ~F.col("key").eqNullSafe(F.col("first_key"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisits, F.lit("")).otherwise(F.col("payload")))
    head = _fields(
        ("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.coalesce(_uri("key"), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                    "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisits, _uri("first_key"))),
        ("WARC-Profile", F.when(revisits, F.lit(_PROFILE))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block").cast("string")),
    )
    (placed.withColumn("block", block)
     .select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), F.col("block")).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"the archive ends inside record {fields.get('warc-record-id')}")
        yield fields, block


_RECORD = {"record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(),
           "payload_digest": pa.string(), "refers_to": pa.string(), "payload": pa.binary(),
           "payload_bytes": pa.int64()}


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the WARC files (gzip or plain) at ``path``.

    ``record_id, record_type, target_uri, payload_digest, refers_to, payload,
    payload_bytes``; the last two are NULL for revisits, and ``payload`` also
    without ``with_payload``. A response whose payload does not have the digest
    that its header states is an error.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _RECORD.values())], names=list(_RECORD))

        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_py())
                stream = gzip.open(raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, held = [], 0
                for fields, block in parse_warc(stream):
                    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    kind, payload = fields["warc-type"], None
                    if kind != "revisit":
                        http = fields.get("content-type", "").startswith("application/http")
                        payload = block.partition(b"\r\n\r\n")[2] if http else block
                        if digest and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"the payload of {fields.get('warc-record-id')} is damaged")
                    rows.append((fields.get("warc-record-id"), kind, fields.get("warc-target-uri"), digest,
                                 fields.get("warc-refers-to"), payload if with_payload else None,
                                 None if payload is None else len(payload)))
                    held += len(payload or b"") if with_payload else 100
                    if held > 8 << 20:
                        yield table(rows)
                        rows, held = [], 0
                if rows:
                    yield table(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(
        records, "record_id string, record_type string, target_uri string, payload_digest string, "
                 "refers_to string, payload binary, payload_bytes bigint")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with every revisit's ``payload_bytes`` taken from the response
    with its payload digest. Only headers are shuffled, so ``payload`` is left out."""
    heads = records.drop("payload")
    responses = heads.where(F.col("record_type") != "revisit").groupBy("payload_digest").agg(
        F.max("payload_bytes").alias("original_bytes"))
    return heads.join(responses, "payload_digest", "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")


def record_key(uri: str | Column) -> Column:
    """The key that :func:`write_archives` put into a record id."""
    return F.url_decode(F.regexp_extract(uri, f"^<{_KEY}(.*)>$", 1))
