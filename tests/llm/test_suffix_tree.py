import math
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from lapsewatch.llm import suffix_tree
from lapsewatch.llm.suffix_tree import DISCOUNT, SuffixTree, SuffixTreeConfig
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import values

RULE = SuffixTreeConfig(depth=3, min_context=6, min_count=2)


def tokens_of(text: str | None) -> tuple:
    return (*(text or "").encode().lower().split(), "end")


class ReferenceSuffixTree:
    """Dictionary-based reference model that scores each token from its longest matching state."""

    def __init__(self, texts: list[str | None]) -> None:
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for i, token in enumerate(tokens):
                for length in range(min(i, RULE.depth) + 1):
                    self.after[tokens[i - length : i]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        self.back_off, self.states = {}, {()}
        for context, total in self.totals.items():
            frequent_tokens = [
                token
                for token, count in self.after[context].items()
                if count >= RULE.min_count
            ]
            if context and frequent_tokens and total >= RULE.min_context:
                prob_pairs = [
                    (self.chance(context, w), self.chance(context[1:], w))
                    for w in frequent_tokens
                ]
                residual, parent_residual = (
                    1 - sum(probs) for probs in zip(*prob_pairs)
                )
                self.back_off[context] = residual / parent_residual
                kl_divergence = sum(
                    p * math.log(p / q)
                    for p, q in [*prob_pairs, (residual, parent_residual)]
                )
                if total * kl_divergence > len(frequent_tokens) * math.log(total) / 2:
                    self.states.update(context[start:] for start in range(len(context)))

    def chance(self, context: tuple, token: object) -> float:
        count = self.after[context][token]
        total = self.totals[context]
        if not context:
            return (count + 0.1) / (total + 0.1 * (len(self.after[()]) + 1))
        if count >= RULE.min_count:
            return (count - DISCOUNT) / total
        return self.back_off[context] * self.chance(context[1:], token)

    def score(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        base_score = 0.0
        score = 0.0
        for i, token in enumerate(tokens):
            suffixes = (
                tokens[start:i] for start in range(max(i - RULE.depth, 0), i + 1)
            )
            state = next(suffix for suffix in suffixes if suffix in self.states)
            base_score += math.log10(self.chance((), token))
            score += math.log10(self.chance(state, token))
        return (
            len(tokens),
            sum(self.after[()][token] > 0 for token in tokens),
            base_score,
            score,
        )


def generate_text_with_phrases(seed: int) -> str:
    """Mix random words with fixed phrases, two of which differ only in their first and last words."""
    rng = random.Random(seed)
    phrases = [
        "red of the sea",
        "Blue of the sky",
        "once more",
        *generate_text(seed, 3).split(),
    ]
    return " ".join(rng.choices(phrases, k=20))


@pytest.fixture(scope="module")
def trees(spark) -> tuple[SuffixTree, ReferenceSuffixTree]:
    rows = [
        (seed, generate_text_with_phrases(seed)) for seed in range(60)
    ] + make_edge_case_rows()
    return SuffixTree.fit(create_documents_df(spark, rows), RULE), ReferenceSuffixTree(
        [row[1] for row in rows]
    )


@pytest.mark.parametrize("broadcast", [0, 40, suffix_tree.MAX_BROADCAST_GRAMS])
def test_scores_match_reference_implementation(spark, trees, broadcast):
    tree, reference = trees
    rows = (
        [(seed, generate_text_with_phrases(seed)) for seed in range(55, 70)]
        + [(99, "of the unseen")]
        + make_edge_case_rows()
    )
    with patch.object(suffix_tree, "MAX_BROADCAST_GRAMS", broadcast):
        scores_df = tree.score(create_documents_df(spark, rows))
    actual = values(scores_df, "n_tokens", "n_known", "base_score", "score")
    assert actual == [
        pytest.approx(expected)
        for expected in sorted(reference.score(row[1]) for row in rows)
    ]


def test_states_vary_in_length_and_probabilities_sum_to_one(trees):
    _, reference = trees
    assert (b"red", b"of", b"the") in reference.states
    assert (b"sea", b"red", b"of") not in reference.states
    for state in sorted(reference.states)[:12]:
        probabilities = (
            reference.chance(state, token)
            for token in [*reference.after[()], b"unseen"]
        )
        assert sum(probabilities) == pytest.approx(1)


def test_reloaded_tree_scores_learned_word_order_highest(spark, trees, tmp_path):
    trees[0].save(str(tmp_path))
    docs = create_documents_df(
        spark, [(1, "red of the sea"), (2, "red of the sky"), (3, "sea the of red")]
    )
    scores = values(
        SuffixTree.load(spark, str(tmp_path)).score(docs), "doc_id", "score"
    )
    assert scores[0][1] > scores[1][1] > scores[2][1]


def test_empty_tables(spark):
    tree = SuffixTree.fit(create_documents_df(spark, []))
    assert tree.score(create_documents_df(spark, [])).count() == 0
    assert values(tree.score(create_documents_df(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
