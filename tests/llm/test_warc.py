import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lapsewatch.llm.warc.pages import archive_pages, read_archives, restore_pages
from lapsewatch.llm.warc.records import (
    CorruptArchiveError,
    encode_record,
    gzip_member,
    read_records,
)
from lapsewatch.llm.warc.source import SCHEMA, WarcReader, register
from tests.llm.support import generate_text
from tests.support import table, values

PAGES_SCHEMA = "page_id bigint, url string, html string"


def made_up_record(number: int, kind: str, uri: str | None = None) -> bytes:
    payload = f"{generate_text(number, 3000)}\r\n\r\nWARC/1.1\r\n".encode()
    fields = {
        "record_type": kind,
        "record_id": f"<urn:x:{number}>",
        "date": "2025-01-01",
    }
    return encode_record({**fields, "target_uri": uri, "payload": payload})


def is_resource(record: dict) -> bool:
    return record["record_type"] == "resource"


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, as_if_large, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(1, 200_000)
    rows = [
        (1, "u\r\nWARC-Type: x", large_html),
        (5, None, large_html),
        (5, None, large_html),
        (None, "u", large_html),
    ]
    rows += [
        (2, "u", small_html),
        (3, "u", small_html),
        (6, "u", None),
        (7, "u", "\r\n\r\n"),
        (8, "u", long_html),
    ]
    extra_columns = dict.fromkeys(["payload", "content", "original"], lit(1))
    archive_pages(
        table(spark, PAGES_SCHEMA, rows).withColumns(extra_columns), str(tmp_path)
    )
    restored_df = restore_pages(spark, str(tmp_path))
    assert values(restored_df, "page_id", "record_type", "refers_to", "html") == [
        (None, "revisit", 5, large_html),
        (1, "revisit", 5, large_html),
        (2, "response", None, small_html),
        (3, "response", None, small_html),
        (5, "response", None, large_html),
        (5, "response", None, large_html),
        (6, "response", None, ""),
        (7, "response", None, "\r\n\r\n"),
        (8, "response", None, long_html),
    ]
    assert set(values(restored_df, "url")) == {
        ("u",),
        ("about:blank",),
        ("u%0D%0AWARC-Type: x",),
    }
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    digest = base64.b32encode(hashlib.sha1(large_html.encode()).digest())
    assert (
        archive_bytes.count(large_html.encode()),
        archive_bytes.count(b"sha1:" + digest),
    ) == (2, 4)


@pytest.mark.parametrize(
    "pack",
    [
        b"".join,
        lambda records: gzip.compress(b"".join(records)),
        lambda records: b"".join(map(gzip.compress, records)),
        lambda records: b"".join(gzip_member(record, 1) for record in records),
    ],
)
def test_reads_all_compression_layouts_and_detects_truncation(pack):
    archive = pack(list(map(made_up_record, range(4), ["metadata", "resource"] * 2)))
    records = list(read_records(io.BytesIO(archive), is_resource))
    assert list(map(encode_record, records)) == [
        made_up_record(i, "resource") for i in (1, 3)
    ]
    for include_payloads in (True, False):
        with pytest.raises(CorruptArchiveError):
            list(read_records(io.BytesIO(archive[:-50]), is_resource, include_payloads))


def test_filter_pushdown_skips_decoding_excluded_payloads(spark, tmp_path):
    # The end of the first record is deliberately corrupted.
    corrupt_member = (
        gzip_member(made_up_record(1, "metadata"), 1)[:-900] + b"\xff" * 900
    )
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_member + gzip_member(made_up_record(2, "resource"), 1)
    )
    filtered_df = read_archives(spark, str(tmp_path), "record_type = 'resource'")
    assert values(filtered_df, "record_id") == [("<urn:x:2>",)]
    with pytest.raises(PySparkException, match="a.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()


def test_filter_pushdown_matches_spark_semantics(spark, tmp_path):
    uris = ["http://a.example/x", "https://b.example/y", None]
    records = (made_up_record(i, "resource", uri) for i, uri in enumerate(uris))
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    archives_df = read_archives(spark, str(tmp_path))
    in_memory_df = spark.createDataFrame(archives_df.toArrow())
    conditions = [
        "target_uri not like 'https:%'",
        "not (target_uri <=> 'http://a.example/x') and content_length > 10",
        "record_id in ('<urn:x:0>', '<urn:x:2>') and target_uri is null",
        "target_uri like '%/y' and file like '%a.w%' and length(payload) > 0",
        "true",
    ]
    for condition in conditions:
        expected = values(in_memory_df.filter(condition), "record_id")
        assert (
            values(read_archives(spark, str(tmp_path), condition), "record_id")
            == expected
        )
        assert values(archives_df.filter(condition), "record_id") == expected
    union_df = archives_df.filter("target_uri is null").union(
        archives_df.filter("target_uri is not null")
    )
    assert union_df.select("record_id").distinct().count() == 3


def test_partitions_are_balanced_by_size_and_exclude_hidden_files(spark, tmp_path):
    for name, size in {"a": 60, "b": 50, "c": 40, "d": 30, "_unfinished": 99}.items():
        (tmp_path / f"{name}.warc").write_bytes(bytes(size))
    reader = WarcReader(
        StructType.fromDDL(SCHEMA), {"path": str(tmp_path), "partitionBytes": "90"}
    )
    assert sorted(
        [path[-6] for path in partition.value] for partition in reader.partitions()
    ) == [
        ["a", "d"],
        ["b", "c"],
    ]


def test_files_roll_over_and_failed_job_commits_no_output(spark, tmp_path):
    register(spark)
    rows = [("resource", f"<urn:x:{i}>", "2025-01-01") for i in range(3)]
    schema = "record_type string, record_id string, date string"
    with pytest.raises(Exception, match="needs a record_id"):
        table(spark, schema, [*rows, ("resource",)]).write.save(
            str(tmp_path), "warc", "append"
        )
    table(spark, schema, rows).coalesce(1).write.save(
        str(tmp_path), "warc", "append", fileBytes=1
    )
    files = values(read_archives(spark, str(tmp_path)), "file")
    assert len(files) == len(set(files)) == 3


def test_empty_table(spark, tmp_path):
    archive_pages(table(spark, PAGES_SCHEMA, []), str(tmp_path / "new"))
    assert restore_pages(spark, str(tmp_path / "new")).count() == 0
