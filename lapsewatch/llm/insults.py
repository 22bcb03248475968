"""The blocklist the quality classifier uses to reject abusive but otherwise well-written text.

Words are lowercased and stripped of leading and trailing ASCII punctuation before matching.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, explode

from lapsewatch.functions.draws import uniform_draw
from lapsewatch.llm.batches import (
    TokenizedTexts,
    to_list_array,
    segment_ids,
    map_text_batches,
    segment_sums,
    split_words,
)
from lapsewatch.llm.documents import store

# Common English terms of abuse.
INSULTS = (
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

# A text is abusive if it has at least this many insults and they exceed this fraction of its words.
MIN_INSULTS = 2
MIN_INSULT_RATIO = 0.005

MAX_LABELS = 50_000
MAX_LEARNED_WORDS = 100_000


def learn_insults(
    docs: DataFrame,
    labels: DataFrame,
    min_documents: int = 3,
    min_toxic_ratio: float = 0.8,
    max_labels: int = MAX_LABELS,
    seed: int = 42,
) -> list[str]:
    """Return `INSULTS` plus the words, in any language, associated with ``toxic`` documents.

    A word is added if it occurs in at least ``min_documents`` distinct toxic texts and at least
    ``min_toxic_ratio`` of the labelled texts containing it are toxic. Texts are deduplicated first.
    At most ``max_labels`` ids are sampled and broadcast, so the label join shuffles no text.

    An id or a text is toxic if any of its labels is 1. Null texts and labels with a null id or
    value are ignored. If there is no non-toxic text to compare with, only `INSULTS` is returned.
    No other column is read. Raises ValueError if more than `MAX_LEARNED_WORDS` words qualify.
    """
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .orderBy(uniform_draw("insults", seed, "doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    texts = store(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    if texts.filter("toxic = 0").isEmpty():
        return sorted(INSULTS)
    vocabulary = map_text_batches(_distinct_words, "array<string>", "text").alias(
        "words"
    )
    learned = (
        texts.select("toxic", vocabulary)
        .select("toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic_texts"), avg("toxic").alias("share"))
        .filter(
            (col("toxic_texts") >= min_documents) & (col("share") >= min_toxic_ratio)
        )
        .filter(col("word").rlike(r"\p{L}"))
        .take(MAX_LEARNED_WORDS + 1)
    )
    if len(learned) > MAX_LEARNED_WORDS:
        raise ValueError(
            "Too many words look toxic. Label more clean texts or raise the limits."
        )
    return sorted({*INSULTS, *(row.word for row in learned)})


def count_insults(words: TokenizedTexts, insults: Sequence[str]) -> np.ndarray:
    """Count the words in each text that appear in ``insults``."""
    normalised = _normalise_words(words.vocabulary)
    is_insult = pc.is_in(normalised, pa.array(insults, normalised.type)).to_numpy(
        zero_copy_only=False
    )
    return segment_sums(is_insult[words.codes], words.bounds, np.int64)


def is_abusive(n_insults: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Flag abusive texts. One match is not enough, as blocklisted words also have harmless uses."""
    return (n_insults >= MIN_INSULTS) & (n_insults > MIN_INSULT_RATIO * n_words)


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), string.punctuation)


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    normalised = _normalise_words(words.vocabulary).dictionary_encode()
    pairs = np.unique(
        segment_ids(words.bounds) << 32 | normalised.indices.to_numpy()[words.codes]
    )
    bounds = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return to_list_array(normalised.dictionary.take(pairs & 0xFFFFFFFF), bounds)
