"""Archive web pages to WARC, deduplicating large payloads, and restore them."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    count,
    create_map,
    format_string,
    isnotnull,
    length,
    lit,
    lpad,
    md5,
    nvl,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from lapsewatch.functions.columns import with_pushdown_barrier
from lapsewatch.llm.documents import null_to_empty, store
from lapsewatch.llm.warc.source import register
from lapsewatch.operators.skew import skew_join

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def read_archives(
    spark: SparkSession, path: str, where: Column | str = "true", payloads: bool = True
) -> DataFrame:
    """Read the WARC records at ``path`` that match ``where``, with the schema `source.SCHEMA`.

    Header predicates in ``where`` are pushed down and evaluated before payloads are decoded. Later
    filters are not pushed down, so the result is safe to reuse. A corrupt file raises an error.
    """
    register(spark)
    parallelism = spark.sparkContext.defaultParallelism
    records = spark.read.format("warc").load(
        path, payloads=payloads, minPartitions=parallelism
    )
    columns = {name: col(name) for name in records.columns}
    return records.filter(where).select(with_pushdown_barrier(**columns))


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Append one WARC record to ``folder`` for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ``page_id`` is written as a response, and the others as revisit records that refer to it. Rows
    tied for that ID are all responses with the same record ID, and null IDs sort lowest. Null
    ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Other columns are
    ignored, and empty input produces an empty folder.
    """
    register(pages.sparkSession)
    page_id = col("page_id")
    payload = col("payload")
    payload_size = length("payload")
    # Archives declare a SHA-1 digest, but SHA-1 has known collisions, so deduplicate on SHA-256.
    content_hash = unhex(sha2(payload, 256))
    pages = pages.select(
        page_id, "url", null_to_empty("html").cast("binary").alias("payload")
    )
    pages = pages.withColumn("content", content_hash)
    originals = store(
        pages.filter(payload_size >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(page_id).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = isnotnull("original") & ~page_id.eqNullSafe(col("original"))
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    headers = create_map(
        *(lit(PAGE_ID_FIELD), page_id.cast("string")),
        *(lit("WARC-Profile"), when(is_revisit, _REVISIT_PROFILE)),
    )
    records = skew_join(pages, originals, ["content"]).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page_id).alias("record_id"),
        lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        nvl("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, _record_id(col("original"))).alias("refers_to"),
        concat(lit("sha1:"), _hex_to_base32(F.sha1(payload))).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        headers.alias("headers"),
        format_string(_HTTP_HEADER_TEMPLATE, payload_size)
        .cast("binary")
        .alias("http_head"),
        when(~is_revisit, payload).alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)


def restore_pages(spark: SparkSession, folder: str, **projections: Column) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``projections``.

    ``projections`` are named expressions over the full ``payload``, defaulting to ``html``. They
    are evaluated as responses are read, so only their results are materialized. A revisit gets
    these values, and the page ID in ``refers_to``, from the response it refers to. They are null if
    that response is missing from the folder.
    """
    projections = projections or {"html": col("payload").cast("string")}
    page_columns = (
        try_element_at("headers", lit(PAGE_ID_FIELD)).try_cast("long").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    )
    responses = store(
        read_archives(spark, folder, "record_type = 'response'").select(
            *page_columns,
            "record_id",
            *(expr.alias(name) for name, expr in projections.items()),
        )
    )
    revisits = store(
        read_archives(spark, folder, "record_type = 'revisit'", payloads=False).select(
            *page_columns, col("refers_to").alias("record_id")
        )
    )
    originals = (
        responses.join(
            revisits.select("record_id").distinct(), "record_id", "left_semi"
        )
        .select("record_id", col("page_id").alias("refers_to"), *projections)
        .distinct()
    )
    resolved = skew_join(revisits, originals, ["record_id"])
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page ID and content hash, so revisits can recompute it."""
    digest = md5(concat_ws(":", F.hex("content"), page_id))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 Base32, ten hex digits at a time."""
    groups = regexp_extract_all(sha1, lit(".{10}"), 0)
    digits = transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0"))
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(array_join(digits, ""), *alphabets)
