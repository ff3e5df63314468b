"""Web archives (WARC 1.1): write captures, read records, assemble captures.

A capture is a transaction of up to three records: the request, the response
(or a revisit of an equal earlier payload) and metadata.  The request and the
metadata name the response they belong to in ``WARC-Concurrent-To``; assembly
joins them over those identifiers into one nested row per capture.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import join_side
from dockyard.sources.tables import read_table_files
from dockyard.store import new_dir

END = "\r\n\r\n"
RECORDS_PER_FILE = 20_000
RECORD_SCHEMA = ("record_id string, type string, concurrent_to string, refers_to string, uri string, date string, "
                 "declared_digest string, payload_bytes long, payload_digest string, payload binary")
_BATCH_BYTES = 4 << 20


def _identifier(kind: str, key: Column) -> Column:
    h = F.md5(F.concat(F.lit(kind + ":"), key))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def _record(kind: Column | str, fields: dict[str, Column], body: Column) -> Column:
    """One record without its closing blank lines; null fields are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *named,
                                F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))), F.lit(END), body)


def _key(page_id: Column, url: Column, copy: Column) -> Column:
    """A text for each page row; JSON leaves nulls out, so they differ from empty text."""
    return F.to_json(F.struct(page_id.alias("id"), url.alias("url"), F.col("digest"), copy.alias("copy")))


def _with_copy_numbers(pages: DataFrame) -> DataFrame:
    """``pages`` (id, url, payload, digest) with ``copy``: 0, 1, 2... among equal rows."""
    counts = pages.groupBy("id", "url", "digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = join_side(counts.toDF("_id", "_url", "_digest", "n"), "repeated")
    once = pages.withColumn("copy", F.lit(0).cast("long"))
    if repeated.isEmpty():
        return once
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("url").eqNullSafe(F.col("_url")) & (F.col("digest") == F.col("_digest"))
    # one of the equal rows, multiplied in blocks, so that many copies spread over tasks
    again = (pages.join(repeated, same).dropDuplicates(["id", "url", "digest"])
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(RECORDS_PER_FILE).cast("long"))))
             .repartition("digest", "id", "url", "block")
             .withColumn("copy", F.explode(F.sequence("block", F.least(F.col("block") + RECORDS_PER_FILE, F.col("n")) - 1))))
    return once.join(repeated, same, "left_anti").unionByName(again.select(*once.columns))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 100) -> None:
    """Write each page as a request, a response or revisit, and a metadata
    record that holds its id, into gzipped archives under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is the response and the others revisit it.  Every row
    has records of its own, also if its id is missing or repeated.  A null
    payload or id is empty; a null url leaves its field out.  Other columns are
    ignored.  Each task writes files of its own, so no archive outgrows a
    task's share of the rows."""
    clean = F.regexp_replace(F.col(url_col), "[\\x00-\\x20]+", "")
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), clean.alias("url"), payload.alias("payload")).withColumn("digest", F.sha2(F.encode("payload", "utf-8"), 256))
    pages = _with_copy_numbers(pages)
    first = (pages.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
             .agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "url", "copy")).alias("first"), F.count(F.lit(1)).alias("n")))
    pages = pages.join(first.where("n > 1").select("digest", "first"), "digest", "left")

    is_first = F.col("id").eqNullSafe(F.col("first.id")) & F.col("url").eqNullSafe(F.col("first.url")) & (F.col("copy") == F.col("first.copy"))
    revisit = F.isnotnull("first") & ~is_first
    key = _key(F.col("id"), F.col("url"), F.col("copy"))
    response = _identifier("response", key)
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(END))
    records = [
        _record("request", {"WARC-Record-ID": _identifier("request", key), **common, "WARC-Concurrent-To": response, "Content-Type": F.lit("application/http; msgtype=request")},
                F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END))),
        _record(F.when(revisit, "revisit").otherwise("response"),
                {"WARC-Record-ID": response, **common, "WARC-Refers-To": F.when(revisit, _identifier("response", _key(F.col("first.id"), F.col("first.url"), F.col("first.copy")))),
                 "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"), "Content-Type": F.lit("application/http; msgtype=response")},
                F.when(revisit, http).otherwise(F.concat(http, "payload"))),
        _record("metadata", {"WARC-Record-ID": _identifier("metadata", key), **common, "WARC-Concurrent-To": response, "Content-Type": F.lit("application/warc-fields")},
                F.concat(F.lit("id: "), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\r\n"))),
    ]
    (pages.select(F.concat_ws(END, *records)).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _inflated(content: bytes) -> bytes:
    """An archive's bytes; gzipped ones may hold one member per record."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts)


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and body of each record."""
    at = 0
    while (at := archive.find(b"WARC/", at)) >= 0:
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        at = end + 4 + int(fields["content-length"])
        yield fields, archive[end + 4:at]


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path`` (gzipped or not), in
    the columns of RECORD_SCHEMA.  The payload is the body after any HTTP
    header; its length and SHA-256 are computed from the bytes read.
    ``payloads=False`` leaves the payloads of requests and responses out.
    Each archive is read by one task."""
    schema = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for fields, body in _records(_inflated(content.as_py())):
                    payload = body.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").startswith("application/http") else body
                    keep = payloads or fields.get("warc-type") == "metadata"
                    rows.append((fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
                                 fields.get("warc-target-uri"), fields.get("warc-date"), fields.get("warc-payload-digest"),
                                 len(payload), hashlib.sha256(payload).hexdigest(), payload if keep else None))
                    held += 1000 + len(payload) * keep
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit: record_id, uri, date, and the nested
    ``response``, ``request`` and ``metadata`` records (null if missing).
    Records archived twice under one identifier count once."""
    nested = lambda kinds, key, name: (records.where(F.col("type").isin(*kinds)).dropDuplicates([key])
                                       .select(F.col(key).alias("record_id"), F.struct(*records.columns).alias(name)))
    responses = nested(("response", "revisit"), "record_id", "response")
    return (responses.join(nested(("request",), "concurrent_to", "request"), "record_id", "left")
            .join(nested(("metadata",), "concurrent_to", "metadata"), "record_id", "left")
            .select("record_id", "response.uri", "response.date", "response", "request", "metadata"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Per capture its page_id, payload_bytes, payload_digest, record_type, refers_to (the
    page that it repeats) and intact.  Size and digest come from the bytes read, a revisit's
    from those of the response it refers to; a payload that is not the one its record
    declares is not intact."""
    captures = assemble_captures(records).select(
        F.nullif(F.regexp_extract(F.decode("metadata.payload", "utf-8"), "(?m)^id: (-?\\d+)", 1), F.lit("")).cast("long").alias("page_id"), "record_id", "response")
    originals = captures.where("response.type = 'response'").select(F.col("record_id").alias("original"), F.col("page_id").alias("refers_to"),
                                                                    F.col("response.payload_bytes").alias("original_bytes"), F.col("response.payload_digest").alias("original_digest"))
    digest = F.coalesce("original_digest", "response.payload_digest")
    return (captures.join(originals, F.col("response.refers_to") == F.col("original"), "left")
            .select("page_id", F.coalesce("original_bytes", "response.payload_bytes").alias("payload_bytes"),
                    digest.alias("payload_digest"), F.col("response.type").alias("record_type"), "refers_to",
                    (F.col("response.declared_digest") == F.concat(F.lit("sha256:"), digest)).alias("intact")))


def page_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and report each capture:
    what its payload is, and which other page it repeats."""
    path = new_dir(spark, "archives")
    write_archives(read_table_files(spark, data_dir, "pages"), path)
    return archived_pages(read_records(spark, path, payloads=False))
