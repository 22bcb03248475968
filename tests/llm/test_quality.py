import os

import numpy as np
import pytest

from lapsewatch.llm.insults import INSULTS, is_abusive, learn_insults
from lapsewatch.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, QualityModel
from lapsewatch.sources.tables import read_table
from tests.llm.support import create_documents_df, make_edge_case_rows, read_stored_rows
from tests.support import area_under_roc, table, values

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark, medium_data) -> QualityModel:
    return QualityModel.fit(
        read_table(spark, medium_data, "documents"), max_examples=600
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(40_000) < 0.75
    is_correct = rng.random((len(is_good), 5)) < accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert label_model.prior == pytest.approx(0.75, abs=0.02)
    majority_vote = (votes == GOOD).sum(1) >= (votes == BAD).sum(1)
    assert ((label_model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean()


def test_scores_agree_with_unseen_ground_truth_labels(spark, medium_data, model):
    predictions = model.classify(read_table(spark, medium_data, "documents")).collect()
    predictions_by_id = {row.doc_id: row for row in predictions}
    doc_ids, is_good, is_toxic = zip(
        *read_stored_rows(medium_data, "labels", "doc_id", "quality", "toxic")
    )
    assert (
        area_under_roc(
            is_good, [predictions_by_id[doc_id].quality_score for doc_id in doc_ids]
        )
        > 0.97
    )
    expected_keep = np.array(is_good, bool) & ~np.array(is_toxic, bool)
    assert (
        np.array([predictions_by_id[doc_id].keep for doc_id in doc_ids])
        == expected_keep
    ).mean() > 0.97


def test_fit_is_independent_of_partitioning(spark, medium_data, model):
    docs = read_table(spark, medium_data, "documents").repartition(5)
    assert np.array_equal(
        QualityModel.fit(docs, max_examples=600).weights, model.weights
    )


def test_learned_insults_filter_held_out_toxic_texts_and_keep_clean_texts(spark, model):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    insults = learn_insults(docs, labels.filter("doc_id % 4 != 1"))
    held_out_df = docs.join(labels.filter("doc_id % 4 = 1 and quality = 1"), "doc_id")
    predictions = values(
        model.classify(held_out_df, threshold=0, insults=insults), "toxic", "keep"
    )
    is_toxic, is_kept = np.array(predictions, bool).T
    assert is_kept[is_toxic].mean() < 0.1
    assert is_kept[~is_toxic].mean() > 0.99


def test_insults_are_learned_from_distinct_labelled_texts(spark):
    # The words are synthetic. Only 'grök' appears in three distinct toxic texts and no clean ones.
    texts = [
        "la Grök! 7",
        "(grök) la zub 7",
        "la GRÖK grök 7",
        "la zub",
        "la zub",
        "la",
        "la la",
    ]
    docs = create_documents_df(
        spark, [*enumerate(texts), (7, "grök"), *make_edge_case_rows()]
    )
    label_rows = [
        *enumerate([1, 1, 1, 1, 1, 0, 0, None]),
        (0, 0),
        (None, 1),
        (9000, 1),
        (9002, 0),
    ]
    labels = table(spark, LABELS_SCHEMA, [*label_rows, (9001, 0), (9001, 0), (9005, 0)])
    assert set(learn_insults(docs, labels)) == {*INSULTS, "grök"}
    assert set(learn_insults(docs, labels.filter("toxic = 1"))) == set(INSULTS)
    assert set(learn_insults(docs, labels, max_labels=2)) == set(INSULTS)
    assert set(
        learn_insults(create_documents_df(spark, []), table(spark, LABELS_SCHEMA, []))
    ) == set(INSULTS)


def test_is_abusive_requires_minimum_insult_count_and_density():
    flags = is_abusive(np.array([1, 2, 2, 2]), np.array([5, 5, 399, 400]))
    assert flags.tolist() == [False, True, True, False]


def test_edge_case_rows(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    classified_df = QualityModel.fit(docs).classify(docs)
    assert classified_df.filter("quality_score between 0 and 1").count() == docs.count()
    no_words_df = classified_df.filter("doc_id in (9000, 9002, 9003)")
    assert (
        values(no_words_df, "quality_score", "weak_label", "keep")
        == [(0.0, 0.0, False)] * 3
    )


def test_empty_table(spark):
    untrained_model = QualityModel.fit(create_documents_df(spark, []))
    assert untrained_model.classify(create_documents_df(spark, [])).collect() == []
    classified_df = untrained_model.classify(
        create_documents_df(spark, [(1, "Fine."), (2, None)])
    )
    assert values(classified_df, "quality_score") == [(0.0,), (0.5,)]
