import os
import random
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import repeats
from lapsewatch.llm.induced_sort import permuted_lcp_array, suffix_array
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import values


def find_spans_brute_force(rows: list[tuple], window: int) -> Counter:
    contents = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        content[i : i + window] for content in contents for i in range(len(content))
    )
    result = Counter()
    for row, content in zip(rows, contents):
        covered = np.zeros(len(content), bool)
        for i in range(len(content) - window + 1):
            if window_counts[content[i : i + window]] > 1:
                covered[i : i + window] = True
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(content)), covered.item)
            if is_covered
        )
        result[row[0], row[1], tuple((run[0], run[-1] + 1) for run in runs)] += 1
    return result


def find_spans_with_spark(spark, rows: list[tuple], window: int) -> Counter:
    result = repeats.find_repeats(create_documents_df(spark, rows), window).collect()
    return Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.repeated_spans))) for row in result
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4))
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, n_repeats):
    symbols = [*pattern * n_repeats, 0]
    text = np.array(symbols, np.uint16)
    sorted_suffixes = suffix_array(text)
    assert sorted_suffixes.tolist() == sorted(
        range(len(text)), key=lambda i: symbols[i:]
    )
    predecessors, lcp_lengths = permuted_lcp_array(text, sorted_suffixes)
    for previous, suffix in zip(sorted_suffixes, sorted_suffixes[1:]):
        assert predecessors[suffix] == previous
        assert lcp_lengths[suffix] == len(
            os.path.commonprefix([symbols[previous:], symbols[suffix:]])
        )


def test_sample_and_edge_case_rows_match_brute_force(spark, small_data):
    rows = (
        read_stored_rows(small_data, "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    assert find_spans_with_spark(spark, rows, 200) == find_spans_brute_force(rows, 200)


def test_window_boundaries_overlaps_and_document_ends(spark):
    full_window = generate_text(1, 90)[:200]
    too_short = generate_text(2, 90)[:199]
    split_text = generate_text(3, 90)[:300]
    texts = [
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{too_short}>",
        f"[{too_short}]",
        "z" * 200,
        "y" * 201,
    ]
    rows = list(enumerate([*texts, split_text[:150], split_text[150:], split_text]))
    spans_by_id = {
        doc_id: spans
        for doc_id, _, spans in find_spans_with_spark(spark, rows, 200)
        if spans
    }
    assert spans_by_id == {0: ((1, 201),), 1: ((1, 201),), 5: ((0, 201),)}


def test_splitting_skewed_keys_preserves_all_spans(spark, as_if_large):
    rng = random.Random(5)
    noise = ["".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(240)]
    shared_substring = generate_text(6, 9)[:21]
    rows = list(enumerate(map(shared_substring.join, zip(noise[::2], noise[1::2]))))
    rows += [(500, "abc" * 50), (501, "é" * 40)]
    with patch.object(repeats, "PIECES_PER_CORE", 2), patch.object(
        repeats, "PIECES_PER_SHARD", 9
    ):
        assert find_spans_with_spark(spark, rows, 30) == find_spans_brute_force(
            rows, 30
        )


def test_remove_repeats_preserves_valid_utf8_and_unaffected_rows(spark):
    passage = generate_text(7, 90)[:220]
    rows = [
        (1, f"a{passage}é!"),
        (2, f"b{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
        (6, "ok"),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = repeats.remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (1, "a!"),
        (2, "b?"),
        (4, None),
        (5, ""),
        (6, "ok"),
    ]


def test_empty_table_and_too_small_window(spark):
    assert repeats.find_repeats(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 24"):
        repeats.find_repeats(create_documents_df(spark, []), 5)
