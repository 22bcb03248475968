"""A weakly supervised quality classifier that needs no manual labels.

Labelling functions each vote good or bad on a document, or abstain. They overlap and are noisy, so
expectation-maximisation estimates their confusion matrices from their agreement (Dawid and Skene
1979). The resulting soft labels train a linear scorer on hashed words and word shapes, which also
generalises to documents on which every labelling function abstains (Ratner et al. 2016).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lapsewatch.functions.draws import uniform_draw
from lapsewatch.llm import batches
from lapsewatch.llm.batches import (
    TokenizedTexts,
    to_list_array,
    segment_ids,
    map_text_batches,
    segment_sums,
    splitmix64,
    split_words,
)
from lapsewatch.llm.documents import doc_key, with_struct_fields
from lapsewatch.llm.insults import INSULTS, count_insults, is_abusive

# The scorer is fitted on at most this many documents. The label model uses the votes on all of them.
MAX_EXAMPLES = 10_000
FEATURE_BITS = 18

# With three possible votes each, this limits the collected vote patterns to 531,441 rows.
MAX_LABELLING_FUNCTIONS = 12

BAD, GOOD, ABSTAIN = range(3)

# Added to the word count when normalising features, so a few words cannot dominate a short text.
_LENGTH_SMOOTHING = 4
_INTERCEPT_INDEX = 0
_L2_PENALTY = 1e-5
_MAX_STEPS = 200


class LabellingFunction(NamedTuple):
    """A heuristic that votes on the fraction of a text's words flagged by ``marks``.

    It votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad`` threshold;
    either may be the larger. It abstains between the two, and on texts shorter than ``min_words``.
    """

    name: str
    marks: Callable[[TokenizedTexts], np.ndarray]
    good: float
    bad: float
    min_words: int = 1

    def vote(self, words: TokenizedTexts) -> np.ndarray:
        n_words = np.diff(words.bounds)
        fractions = segment_sums(self.marks(words), words.bounds) / np.maximum(
            n_words, 1
        )
        scaled = (fractions - self.bad) / (self.good - self.bad)
        conditions = [n_words < self.min_words, scaled >= 1, scaled <= 0]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


def regex_matcher(pattern: str) -> Callable[[TokenizedTexts], np.ndarray]:
    """Return a function that flags the words containing a match for an RE2 pattern."""

    def match_words(words: TokenizedTexts) -> np.ndarray:
        matches = pc.match_substring_regex(words.vocabulary, pattern)
        return matches.to_numpy(zero_copy_only=False)[words.codes]

    return match_words


def _lag_within_text(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Return the previous word's value, or 0 for the first word of each text."""
    lagged = np.roll(values, 1)
    lagged[words.bounds[words.bounds < len(values)]] = 0
    return lagged


def _mark_repeated_words(words: TokenizedTexts) -> np.ndarray:
    return words.codes + 1 == _lag_within_text(words.codes + 1, words)


def _mark_repeated_ngrams(length: int, words: TokenizedTexts) -> np.ndarray:
    """Flag the words that end an n-gram of ``length`` words already seen in the same text."""
    hashes = segment_ids(words.bounds).astype(np.uint64)
    codes = words.codes.astype(np.uint64) + 1
    for _ in range(length):
        hashes = splitmix64(hashes) + codes
        codes = _lag_within_text(codes, words)
    return pd.Series(hashes).duplicated().to_numpy()


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain_words",
        regex_matcher(r"^\pP?\pL[\p{Ll}\p{Lo}\pM'’-]*\pP?$"),
        good=0.8,
        bad=0.6,
    ),
    LabellingFunction(
        "symbols", regex_matcher(r"[#$%&*<=>\\^_|~]|[!?]{2}"), good=0.05, bad=0.2
    ),
    LabellingFunction("no_letters", regex_matcher(r"^\PL+$"), good=0.1, bad=0.3),
    LabellingFunction(
        "shouting", regex_matcher(r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"), good=0.1, bad=0.4
    ),
    LabellingFunction(
        "function_words",
        regex_matcher(r"^\p{Ll}{1,3}$"),
        good=0.15,
        bad=0.05,
        min_words=20,
    ),
    LabellingFunction(
        "sentences",
        regex_matcher(r"\pL[.!?。][\"'”)]?$"),
        good=0.02,
        bad=0.005,
        min_words=40,
    ),
    LabellingFunction("stutter", _mark_repeated_words, good=0.1, bad=0.3, min_words=4),
    LabellingFunction(
        "repeated_phrases",
        partial(_mark_repeated_ngrams, 3),
        good=0.25,
        bad=0.5,
        min_words=8,
    ),
    LabellingFunction(
        "few_distinct_words",
        partial(_mark_repeated_ngrams, 1),
        good=0.7,
        bad=0.8,
        min_words=8,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior of the good class, and the confusion matrices ``chances[truth, labeller, vote]``.

    Abstentions are treated as uninformative. Otherwise short texts would form a class of their own.
    """

    prior: float
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation over the distinct vote patterns and their counts.

        Documents with bad votes start with a low posterior, which prevents label switching.
        """
        one_hot = votes[:, :, None] == [BAD, GOOD]
        # One pseudo-count per class, biased towards the correct vote, keeps probabilities above 0.
        pseudo_counts = np.array([[0.6, 0.4], [0.1, 0.9]])[:, None]
        p_good = 0.99 * 0.4 ** (votes == BAD).sum(1)
        for _ in range(_MAX_STEPS):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cp,plv->clv", class_counts, one_hot) + pseudo_counts
            )
            prior = (class_counts[GOOD].sum() + 1) / (counts.sum() + 2)
            model = cls(prior, vote_counts / vote_counts.sum(2, keepdims=True))
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        log_ratios = np.log(self.chances[GOOD] / self.chances[BAD])
        log_odds = ((votes[:, :, None] == [BAD, GOOD]) * log_ratios).sum((1, 2))
        return _sigmoid(log_odds + np.log(self.prior / (1 - self.prior)))

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        specificity = self.chances[BAD, :, BAD]
        sensitivity = self.chances[GOOD, :, GOOD]
        return (1 - self.prior) * specificity + self.prior * sensitivity


@dataclass(frozen=True)
class QualityModel:
    """The labelling functions, their label model, and the scorer's ``2 ** FEATURE_BITS`` weights."""

    labellers: Sequence[LabellingFunction]
    labels: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_examples: int = MAX_EXAMPLES,
        seed: int = 42,
    ) -> QualityModel:
        """Fit on ``text``. ``doc_id`` is only used to sample up to ``max_examples`` documents.

        Texts without words are ignored, and duplicate rows are counted each time. A model fitted
        on no words scores every text 0.5.
        """
        if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers."
            )
        non_blank = docs.select("doc_id", "text").where(col("text").rlike(r"\S"))
        votes_col = map_text_batches(
            partial(_apply_labelling_functions, labellers), "array<int>", "text"
        )
        vote_patterns = sorted(
            non_blank.select(votes_col.alias("votes"))
            .groupBy("votes")
            .count()
            .collect()
        )
        votes = np.array([row["votes"] for row in vote_patterns], int).reshape(
            -1, len(labellers)
        )
        counts = np.array([row["count"] for row in vote_patterns], float)
        label_model = LabelModel.fit(votes, counts)

        draw = uniform_draw("quality", seed, doc_key())
        return_type = "struct<label: double, buckets: array<int>, shares: array<float>>"
        example = map_text_batches(
            partial(_build_training_examples, labellers, label_model),
            return_type,
            "text",
        )
        examples = (
            non_blank.where(draw * float(counts.sum()) < max_examples)
            .select(draw.alias("draw"), example.alias("example"))
            .orderBy("draw")
            .limit(max_examples)
            .select("example.*")
        )
        return cls(labellers, label_model, _fit_scorer(examples.toArrow()))

    def accuracies(self) -> dict[str, float]:
        names = (labeller.name for labeller in self.labellers)
        return dict(zip(names, self.labels.accuracies().tolist()))

    def classify(
        self, docs: DataFrame, threshold: float = 0.5, insults: Sequence[str] = INSULTS
    ) -> DataFrame:
        """Add ``quality_score``, ``weak_label``, ``n_insults`` and ``keep``.

        ``quality_score`` is the scorer's probability that the text is good, and ``weak_label`` is
        the label model's. Abusive text can be well written, so it is checked separately: a document
        is kept if its score is at least ``threshold`` and `is_abusive` does not flag it for the
        lowercase words in ``insults``. Use `insults.learn_insults` to extend the English blocklist
        to the languages of a corpus.

        Null texts and texts without words get 0 for both probabilities and are not kept. Rows are
        scored independently, regardless of their other columns. Empty input is supported.
        """
        return with_struct_fields(docs, self._verdict(threshold, insults))

    def _verdict(self, threshold: float, insults: Sequence[str]) -> Column:
        def classify_batch(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            n_words = np.diff(words.bounds)
            scores = _score_texts(self.weights, words) * (n_words > 0)
            n_insults = count_insults(words, insults)
            return batches.to_struct_array(
                quality_score=scores,
                weak_label=self.labels.posterior(_votes(self.labellers, words))
                * (n_words > 0),
                n_insults=n_insults,
                keep=(n_words > 0)
                & (scores >= threshold)
                & ~is_abusive(n_insults, n_words),
            )

        fields = (
            "quality_score: double, weak_label: double, n_insults: long, keep: boolean"
        )
        return map_text_batches(classify_batch, f"struct<{fields}>", "text")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _votes(labellers: Sequence[LabellingFunction], words: TokenizedTexts) -> np.ndarray:
    return np.stack([labeller.vote(words) for labeller in labellers], 1)


def _apply_labelling_functions(
    labellers: Sequence[LabellingFunction], texts: pa.Array
) -> pa.Array:
    votes = _votes(labellers, split_words(texts))
    return to_list_array(votes.ravel(), np.arange(len(texts) + 1) * len(labellers))


def _hash_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Return three hash buckets per word: the word, its shape bigram and its repetition flags."""
    shapes = words.vocabulary
    for pattern, replacement in (
        (r"[\p{Ll}\p{Lo}\pM]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\pN+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= 3
    shape_hashes = (batches.hash_strings(shapes) + is_short)[words.codes]
    repetition = (
        1 + _mark_repeated_words(words) + 2 * _mark_repeated_ngrams(3, words)
    ).astype(np.uint64)
    features = (
        words.hashes(),
        splitmix64(shape_hashes) + _lag_within_text(shape_hashes, words),
        repetition,
    )
    return [
        (splitmix64(feature) >> 64 - FEATURE_BITS).view(np.int64)
        for feature in features
    ]


def _score_texts(weights: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    total = segment_sums(
        sum(weights[buckets] for buckets in _hash_features(words)), words.bounds
    )
    return _sigmoid(
        total / (np.diff(words.bounds) + _LENGTH_SMOOTHING) + weights[_INTERCEPT_INDEX]
    )


def _build_training_examples(
    labellers: Sequence[LabellingFunction], labels: LabelModel, texts: pa.Array
) -> pa.Array:
    """Return each text's weak label and its sparse, length-normalised feature vector."""
    words = split_words(texts)
    row_offsets = segment_ids(words.bounds) << FEATURE_BITS
    cells, counts = np.unique(
        [row_offsets | feature for feature in _hash_features(words)], return_counts=True
    )
    text_ids, buckets = np.divmod(cells, 1 << FEATURE_BITS)
    bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    frequencies = counts / (np.diff(words.bounds) + _LENGTH_SMOOTHING)[text_ids]
    return batches.to_struct_array(
        label=labels.posterior(_votes(labellers, words)),
        buckets=to_list_array(buckets, bounds),
        shares=to_list_array(frequencies.astype(np.float32), bounds),
    )


def _fit_scorer(examples: pa.Table) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels by Barzilai-Borwein gradient descent."""
    weights = best_weights = np.zeros(1 << FEATURE_BITS)
    if not examples.num_rows:
        return weights
    labels = examples["label"].to_numpy()
    sizes = pc.list_value_length(examples["buckets"])
    buckets = pc.list_flatten(examples["buckets"]).to_numpy().astype(np.intp)
    frequencies = pc.list_flatten(examples["shares"]).to_numpy()
    bounds = batches.sizes_to_offsets(sizes.to_numpy())

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            segment_sums(weights[buckets] * frequencies, bounds)
            + weights[_INTERCEPT_INDEX]
        )
        loss = (np.logaddexp(0, logits) - labels * logits).mean() + _L2_PENALTY * (
            weights**2
        ).sum() / 2
        errors = (_sigmoid(logits) - labels) / len(labels)
        gradient = np.bincount(
            buckets, np.repeat(errors, np.diff(bounds)) * frequencies, len(weights)
        )
        gradient[_INTERCEPT_INDEX] += errors.sum()
        return loss, gradient + _L2_PENALTY * weights

    (best_loss, gradient), step_size = loss_and_gradient(weights), 1.0
    for _ in range(_MAX_STEPS):
        if np.abs(gradient).max() < 5e-5:
            break
        step = -step_size * gradient
        prev_gradient = gradient
        weights = weights + step
        loss, gradient = loss_and_gradient(weights)
        step_size = (step * (gradient - prev_gradient)).sum() / (
            (gradient - prev_gradient) ** 2
        ).sum()
        if loss < best_loss:
            best_loss, best_weights = loss, weights
    return best_weights
