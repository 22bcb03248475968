import re
from collections import Counter, defaultdict
from unittest.mock import patch

from pyspark.sql.functions import col, inline, sort_array

from lapsewatch.llm import decontamination
from lapsewatch.llm.decontamination import build_index, drop_contaminated, find_matches
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import table, values

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def find_matches_brute_force(rows: list[tuple], items: list[tuple]) -> Counter:
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, reference_tokenize(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]] |= {item_id} - {None}
    return Counter(
        (doc_id, start, size, tuple(sorted(ngram_index[words[start : start + size]])))
        for doc_id, words in ((row[0], reference_tokenize(row[1])) for row in rows)
        for size in set(map(len, ngram_index))
        for start in range(len(words) - size + 1)
        if words[start : start + size] in ngram_index
    )


def test_exact_matches_agree_with_brute_force(spark, small_data):
    rows = (
        read_stored_rows(small_data, "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    items = read_stored_rows(small_data, "benchmark", "item_id", "text")
    leaked_text = generate_text(901, 12)
    items += [
        (70, "ÉTÉ;12"),
        (71, "été"),
        (72, None),
        (73, "?!"),
        (74, "MAMA"),
        (None, "lolo"),
    ]
    items += [(75, leaked_text), (75, leaked_text), (76, leaked_text.upper())]
    matches_df = find_matches(
        create_documents_df(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    )
    exact_matches = (
        matches_df.select("doc_id", inline("matches")).filter("distance = 0").collect()
    )
    actual = Counter(
        (row.doc_id, row.start, row.length, tuple(row.item_ids))
        for row in exact_matches
    )
    assert actual == find_matches_brute_force(rows, items)


def test_finds_proximity_matches_from_stored_index_without_broadcast(
    spark, as_if_large, tmp_path
):
    texts = [
        "a b c rare",
        "a x b c rare",
        "a x x b c rare",
        "a x x x b c rare",
        "b a c rare",
    ]
    docs_df = create_documents_df(
        spark, list(enumerate([*texts, "a b c", "a b rare c c a a b b"]))
    )
    index = build_index(docs_df, str(tmp_path / "index"))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "A, b, c: rare")])
    with patch.object(decontamination, "MAX_BROADCAST_TERMS", 0):
        matches_df = find_matches(docs_df, benchmark_df, index=index).select(
            "doc_id", inline("matches")
        )
    assert values(matches_df, "doc_id", "distance") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (4, 1),
        (6, 2),
    ]


def test_overlapping_windows_count_each_word_once(spark):
    docs_df = create_documents_df(
        spark, [(1, "x a b c d x b c d"), (2, "d c b a"), (3, None)]
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(10, "a b c d"), (9, "c d")])
    matches = col("matches")
    report_df = find_matches(docs_df, benchmark_df, window=3, slop=0).select(
        "doc_id",
        decontamination.count_covered_words(matches),
        sort_array(decontamination.matched_item_ids(matches)),
    )
    assert values(report_df) == [(1, 7, [9, 10]), (2, 0, []), (3, 0, [])]


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "a")])
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert values(drop_contaminated(docs_df, benchmark_df.limit(0))) == values(docs_df)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0
