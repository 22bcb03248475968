"""Test the built-in queries on a synthetic corpus whose results can be computed by hand."""

import hashlib
import math
import re
import zlib

import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import documents as storage
from lapsewatch.llm import queries, queries_sql
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text
from tests.support import create_arrow_table, assert_tables_equal, run_sql, values

PASSAGE = generate_text(1, 90)[:250].strip()
TEXTS = {
    0: f"É{PASSAGE}! One two",
    1: f"<{PASSAGE}>",
    2: None,
    3: "two THREE four",
    4: "12",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    large_html = "é" * 500
    pages = [
        (1, "u", large_html),
        (2, "u", large_html),
        (3, "u", None),
        (4, None, ""),
        (0, "u", large_html),
    ]
    docs = [(doc_id, text, "south", "ab"[doc_id % 2]) for doc_id, text in TEXTS.items()]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "benchmark": (
            "item_id bigint, text string",
            [(9, "Two, three"), (10, "three four")],
        ),
        "pages": ("page_id bigint, url string, html string", pages),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_archive_round_trip_matches_reference_sql(spark, data, small_data):
    for data_dir in (data, small_data):
        actual = queries.archive_round_trip(spark, data_dir).toArrow()
        assert_tables_equal(
            actual, run_sql(queries_sql.ARCHIVE_ROUND_TRIP_SQL, data_dir)
        )


def test_repeated_passages(spark, data):
    passage_length = len(PASSAGE)
    assert values(queries.repeated_passages(spark, data))[:4] == [
        (0, passage_length + 11, passage_length, 1, sha256("É! One two")),
        (1, passage_length + 2, passage_length, 1, sha256("<>")),
        (2, 0, 0, 0, sha256("")),
        (3, 14, 0, 0, sha256(TEXTS[3])),
    ]


def test_benchmark_overlap(spark, data):
    assert values(queries.benchmark_overlap(spark, data))[2:4] == [
        (2, 0, 0, 0, sha256(""), False, 0),
        (3, 3, 3, 2, sha256("10,9"), True, 0),
    ]


def test_language_model_scores(spark, data):
    train_texts = [
        text for doc_id, text in TEXTS.items() if zlib.crc32(b"%d" % doc_id) % 10
    ]
    words = " ".join(filter(None, train_texts)).encode().lower().split()
    n_tokens = len(words) + len(train_texts)
    eos_log_prob = pytest.approx(
        math.log10((len(train_texts) + 0.1) / (n_tokens + 0.1 * (len(set(words)) + 2)))
    )
    actual = values(queries.language_model_scores(spark, data).drop("perplexity"))
    assert actual[2] == (
        2,
        zlib.crc32(b"2") % 10 == 0,
        1,
        1,
        n_tokens,
        eos_log_prob,
        eos_log_prob,
    )


def test_near_duplicates_formats_fingerprints_as_hex(spark, data):
    assert values(queries.near_duplicates(spark, data))[2] == (2, "0" * 16, 2)


@pytest.mark.parametrize("query", [queries.source_mix, queries.benchmark_overlap])
def test_mixing_and_decontamination_plans_avoid_python_and_cross_joins(
    spark, data, monkeypatch, capsys, query
):
    original_write = storage.files.write_table

    def explain_and_write(df, *args, **kwargs):
        df.explain()
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(storage.files, "write_table", explain_and_write)
    assert storage.store(query(spark, data)).count() == len(TEXTS)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
