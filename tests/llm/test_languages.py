from itertools import pairwise, product

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.languages import (
    LanguageProfiles,
    viterbi_spans,
    identify_languages,
    filter_identified_languages,
)
from tests.llm.support import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import values


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for language in SYLLABLES
        for seed in range(8)
    ]
    return LanguageProfiles.fit(
        create_documents_df(spark, rows + make_edge_case_rows())
    )


def test_viterbi_agrees_with_brute_force():
    rng = np.random.default_rng(2)
    bounds = np.cumsum([0, 6, 0, 1, 7, 3, 0, 7])
    scores = rng.normal(0, 2, (bounds[-1], 3))
    priors = rng.normal(0, 1, 3)
    penalty = 1.5

    def score_path(word_scores: np.ndarray, path: tuple[int, ...]) -> float:
        num_switches = sum(left != right for left, right in pairwise(path))
        return (
            priors[list(path[:1])].sum()
            + sum(map(np.take, word_scores, path))
            - penalty * num_switches
        )

    expected = []
    for word_scores in np.split(scores, bounds[1:-1]):
        expected += max(
            product(range(3), repeat=len(word_scores)),
            key=lambda path: score_path(word_scores, path),
        )
    starts, languages = viterbi_spans(
        scores, np.arange(len(scores)), bounds, priors, penalty
    )
    assert np.repeat(languages, np.diff([*starts, len(scores)])).tolist() == expected


def test_segments_mixed_language_text_into_spans(spark, profiles):
    north = generate_text(50, 30, "north")
    east = generate_text(51, 1, "east")
    south = generate_text(52, 90)
    rows = [(1, f"😀 {north.upper()}; {east} {south}."), (2, f"{south} skalur {south}")]
    mixed_doc, loanword_doc = (
        identify_languages(create_documents_df(spark, rows), profiles)
        .sort("doc_id")
        .collect()
    )
    spans = [
        (mixed_doc.text[span.start : span.end].lower(), span.lang)
        for span in mixed_doc.lang_spans
    ]
    assert spans == [(north, "north"), (east, "east"), (south, "south")]
    assert (mixed_doc.lang_pred, mixed_doc.lang_score) == (
        "south",
        pytest.approx(0.74, abs=0.06),
    )
    assert [span.lang for span in loanword_doc.lang_spans] == ["south"]


def test_handles_edge_case_rows_and_unknown_scripts(spark, profiles):
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (1, "12 + 3 ́"), (2, "αβγ 世界")]
    )
    predictions = values(
        identify_languages(docs_df, profiles), "doc_id", "lang_pred", "lang_score"
    )
    assert len(predictions) == docs_df.count()
    assert [doc_id for doc_id, language, _ in predictions if language == "und"] == [
        1,
        9000,
        9002,
        9003,
    ]
    assert (2, "south", 0.0) in predictions and (9005, "south", 1.0) in predictions
    filtered_df = filter_identified_languages(
        docs_df.filter("doc_id is distinct from 9004"), profiles
    )
    assert filtered_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in values(filtered_df, "doc_id")] == [
        None,
        None,
        9001,
        9001,
        9001,
        9005,
    ]


def test_accuracy_on_held_out_documents(spark, medium_data):
    true_labels = dict(read_stored_rows(medium_data, "documents", "doc_id", "lang"))
    predictions = (
        queries.document_languages(spark, medium_data).filter("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.98
    )


def test_handles_empty_tables_and_partitions_without_letters(spark, profiles):
    assert identify_languages(create_documents_df(spark, []), profiles).collect() == []
    null_text_df = identify_languages(create_documents_df(spark, [(1, None)]), profiles)
    empty_profiles = LanguageProfiles.fit(create_documents_df(spark, []))
    unknown_language_df = identify_languages(
        create_documents_df(spark, [(1, "malo")]), empty_profiles
    )
    for result_df in (null_text_df, unknown_language_df):
        assert values(result_df, "lang_pred", "lang_score", "lang_spans") == [
            ("und", 0.0, [])
        ]
