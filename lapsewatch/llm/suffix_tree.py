"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby 1996).

The root predicts a token from its smoothed frequency. A longer context becomes a state only if its
next-token distribution diverges from that of its parent, the context without its first word. Each
token is predicted by the longest state that is a suffix of the preceding words.

The tree is stored as a table that grows with the corpus. Every suffix of a state is also a state,
so the log probability at the longest match equals the root's plus one increment (``step``) for each
state on the path. The table is keyed by n-gram, and scoring sums the steps of a text's n-grams.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    floor,
    inline,
    lit,
    log,
    log10,
    log2,
    monotonically_increasing_id,
    nvl,
    shiftleft,
    shiftrightunsigned,
    when,
)

from lapsewatch.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    segment_ids,
    map_text_batches,
    iter_slices,
    to_struct_array,
)
from lapsewatch.llm.documents import null_to_empty, store, materialise_and_clean_up
from lapsewatch.llm.sieve import build_bloom_filter, might_contain
from lapsewatch.llm.word_hashes import hash_words
from lapsewatch.operators.skew import skew_join
from lapsewatch.session import get_task_count
from lapsewatch.sources import files

# Additive smoothing at the root, and absolute discounting in all longer states.
PSEUDO_COUNT = 0.1
DISCOUNT = 0.75

# The most frequent n-grams (16 to 24 bytes each) are broadcast. The rest are looked up with a join.
MAX_BROADCAST_GRAMS = 4_000_000

# Higher-order n-grams are counted in this many sequential passes (waves). Each pass rescans the
# corpus, but only one pass's shuffle data is on disk at a time.
COUNTING_WAVES = 2

_END_TOKEN_HASH = 0x9E3779B97F4A7C15
_ROOT_CONTEXT_HASH = 0
_NGRAM_COLUMNS = ("context", "parent", "token")


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Thresholds that determine which contexts become states.

    A context of up to ``depth`` words is a candidate if it occurs at least ``min_context`` times.
    Tokens that follow it at least ``min_count`` times get their own probability, and the others
    share the remaining mass in the same proportions as in the parent. A candidate is retained if
    its KL divergence from the parent, times its count, exceeds ``strictness`` times the Bayesian
    information criterion (BIC) penalty for those probabilities.
    """

    depth: int = 3
    min_context: int = 32
    min_count: int = 4
    strictness: float = 1.0

    def __post_init__(self) -> None:
        if not (self.depth >= 1 and self.min_context >= self.min_count >= 1):
            raise ValueError(
                "The depth and counts must be positive, and min_context the largest."
            )


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree, with the token count and vocabulary size of its training corpus.

    ``steps`` holds the log10 probability increment of each ``gram``, both as a state and as a state
    followed by a token. In ``at_root`` rows, the step is a known token's gain over an unseen one.
    """

    steps: DataFrame
    depth: int
    tokens: int
    vocabulary: int

    @classmethod
    def fit(
        cls, docs: DataFrame, rule: SuffixTreeConfig = SuffixTreeConfig()
    ) -> SuffixTree:
        """Fit a tree on ``text``. Nulls count as empty texts, and rows are not deduplicated."""
        texts = docs.select(null_to_empty().alias("text"))
        unigrams = store(_count_ngrams(texts, 1))
        tokens, vocabulary = unigrams.agg(
            nvl(F.sum("count"), lit(0)), F.count("*")
        ).first()
        build_steps = partial(
            _grow_tree, texts, unigrams, _smoothed_root_count(tokens, vocabulary), rule
        )
        return cls(
            materialise_and_clean_up(docs.sparkSession, build_steps),
            rule.depth,
            tokens,
            vocabulary,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SuffixTree:
        metadata = files.read_json(spark, f"{folder}/tree.json")
        return cls(files.read_parquet_artifact(spark, f"{folder}/steps"), **metadata)

    def save(self, folder: str) -> None:
        store(self.steps, f"{folder}/steps")
        metadata = {
            "depth": self.depth,
            "tokens": self.tokens,
            "vocabulary": self.vocabulary,
        }
        files.write_json(self.steps.sparkSession, f"{folder}/tree.json", metadata)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

        ``score`` is the text's log10 probability under the full tree, and ``base_score`` under the
        root (unigram) model. A null or empty text counts as one token. Rows with a null or
        duplicate ``doc_id`` are scored independently. Only ``doc_id`` and ``text`` are read, and
        empty input returns no rows. A tree fitted on an empty corpus has no known tokens and scores
        every text 0.
        """
        return materialise_and_clean_up(docs.sparkSession, partial(self._score, docs))

    def _score(self, docs: DataFrame) -> DataFrame:
        common, rare = _split_by_frequency(self.steps)
        tables = [
            _sorted_steps(common.where(condition))
            for condition in ("at_root", "not at_root")
        ]
        broadcast = docs.sparkSession.sparkContext.broadcast(
            (*tables, build_bloom_filter(rare, "gram"))
        )
        return_type = "struct<tokens: long, known: long, lift: double, step: double, rest: array<long>>"
        sums = map_text_batches(
            partial(_sum_common_steps, broadcast, self.depth), return_type, "text"
        )
        partial_sums = store(
            docs.select("doc_id", sums.alias("sums")).select(
                monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
            )
        )
        broadcast.destroy()

        rare_candidates = partial_sums.select("row", explode("rest").alias("gram"))
        rare_matches = skew_join(rare_candidates, rare, ["gram"], "inner").select(
            "row",
            col("at_root").cast("long").alias("known"),
            when(col("at_root"), col("step")).alias("lift"),
            when(~col("at_root"), col("step")).alias("step"),
        )
        totals = (
            rare_matches.unionByName(partial_sums.select(*rare_matches.columns))
            .groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in ("known", "lift", "step")))
        )
        unseen_log_prob = math.log10(
            PSEUDO_COUNT / _smoothed_root_count(self.tokens, self.vocabulary)
        )
        base_score = col("tokens") * unseen_log_prob + col("lift")
        score = base_score + col("step")
        return totals.join(
            partial_sums.select("row", "doc_id", "tokens"), "row"
        ).select(
            "doc_id",
            col("tokens").alias("n_tokens"),
            col("known").alias("n_known"),
            base_score.alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("tokens")).alias("perplexity"),
        )


def _smoothed_root_count(tokens: int, vocabulary: int) -> float:
    return tokens + PSEUDO_COUNT * (vocabulary + 1)


def _extend_context_hash(context: str, token: str = "token") -> Column:
    """Return the hash of a context followed by a token. Must match `_hash_ngrams`."""
    rotated = shiftleft(context, 1).bitwiseOR(shiftrightunsigned(context, 63))
    return rotated.bitwiseXOR(col(token))


def _hash_ngrams(
    texts: pa.Array, max_length: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hash the n-grams of up to ``max_length`` tokens that end at each token.

    Returns the hashes indexed by n-gram length, each token's position within its text, and the
    text offsets.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    tokens = np.insert(word_hashes, offsets[1:], np.uint64(_END_TOKEN_HASH))
    offsets = offsets + np.arange(len(offsets))
    ngrams = [np.full(len(tokens), _ROOT_CONTEXT_HASH, np.uint64), tokens]
    while len(ngrams) <= max_length:
        contexts = np.roll(ngrams[-1], 1)
        ngrams.append((contexts << 1 | contexts >> 63) ^ tokens)
    positions = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    return [hashes.view(np.int64) for hashes in ngrams], positions, offsets


def _count_ngrams(
    texts: DataFrame, length: int, sieves: Broadcast | None = None, wave: int = 0
) -> DataFrame:
    """Count the n-grams of the given ``length``.

    If ``sieves`` is set, only count n-grams in ``wave`` whose context and suffix pass those two
    Bloom filters.

    Tasks pre-aggregate and emit one row of parallel arrays per shard, which halves the shuffle size
    compared with one row per n-gram. Sharding on the whole n-gram spreads a frequent context across
    all shards, avoiding skew.
    """
    num_partitions = get_task_count(texts.sparkSession)
    array_fields = ", ".join(f"{name} array<long>" for name in _NGRAM_COLUMNS)
    count_partition = partial(
        _count_partition_ngrams, length, sieves, wave, num_partitions
    )
    return (
        texts.mapInArrow(
            count_partition, f"shard int, {array_fields}, count array<int>"
        )
        .repartitionById(num_partitions, "shard")
        .select("shard", inline(arrays_zip(*_NGRAM_COLUMNS, "count")))
        .groupBy("shard", *_NGRAM_COLUMNS)
        .agg(F.sum("count").alias("count"))
        .drop("shard")
    )


def _count_partition_ngrams(
    length: int,
    sieves: Broadcast | None,
    wave: int,
    shard_count: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        ngrams, positions, _ = _hash_ngrams(texts, length)
        is_candidate = positions >= length - 1
        if sieves is not None:
            high_bits = (ngrams[length] >> 32).astype(np.int32)
            is_candidate &= (
                high_bits - high_bits // COUNTING_WAVES * COUNTING_WAVES == wave
            )
        candidates = np.flatnonzero(is_candidate)
        for lag, bloom_filter in zip((1, 0), () if sieves is None else sieves.value):
            candidates = candidates.compress(
                might_contain(bloom_filter, ngrams[length - 1][candidates - lag])
            )
        codes, distinct = pd.factorize(ngrams[length][candidates])
        end_indices = np.empty(len(distinct), np.intp)
        end_indices[codes] = candidates
        contexts = ngrams[length - 1][end_indices - 1]
        # Sort by context within each shard, since runs of equal values compress well.
        shards = distinct % shard_count
        order = np.argsort(shards << 32 | contexts & 0xFFFFFFFF)
        shard_sizes = np.bincount(shards)
        offsets = sizes_to_offsets(shard_sizes[shard_sizes > 0])
        yield pa.record_batch(
            {
                "shard": np.flatnonzero(shard_sizes).astype(np.int32),
                "context": to_list_array(contexts[order], offsets),
                "parent": to_list_array(
                    ngrams[max(length - 2, 0)][end_indices[order] - 1], offsets
                ),
                "token": to_list_array(ngrams[1][end_indices[order]], offsets),
                "count": to_list_array(
                    np.bincount(codes).astype(np.int32)[order], offsets
                ),
            }
        )


def _grow_tree(
    texts: DataFrame, words: DataFrame, root_total: float, rule: SuffixTreeConfig
) -> DataFrame:
    """Build the steps table, using each level's counts to prune the next level's candidates."""
    count = col("count")
    gram = _extend_context_hash("context").alias("gram")
    lower_order = words.select(
        gram, count, ((count + PSEUDO_COUNT) / root_total).alias("chance")
    )
    levels = []
    for length in range(2, rule.depth + 2):
        build_level = partial(_next_level, texts, length, lower_order, rule)
        level = materialise_and_clean_up(texts.sparkSession, build_level)
        levels.append(
            level.select("*", gram, ((count - DISCOUNT) / col("seen")).alias("chance"))
        )
        lower_order = levels[-1].select("gram", count, "chance")
        if lower_order.where(count >= rule.min_context).isEmpty():
            break

    step_dfs, states = [], None
    for level in reversed(levels):
        states = store(_retained_states(level, states, rule))
        token_step = log10(col("chance") / col("inherited")) - col("step")
        continuations = skew_join(
            level, states.select("context", "step"), ["context"], "inner"
        )
        step_dfs.append(continuations.select("gram", count, token_step.alias("step")))
        step_dfs.append(states.selectExpr("context as gram", "seen as count", "step"))
    root_step = log10(count / PSEUDO_COUNT + 1).alias("step")
    non_root_steps = reduce(DataFrame.unionByName, step_dfs).withColumn(
        "at_root", lit(False)
    )
    return non_root_steps.unionByName(
        words.select(gram, count, root_step, lit(True).alias("at_root"))
    )


def _next_level(
    texts: DataFrame, length: int, shorter: DataFrame, rule: SuffixTreeConfig
) -> DataFrame:
    """Return the frequent n-grams of the given ``length``.

    ``seen`` is the context's count, and ``inherited`` is the token's probability under the parent.
    """
    count = col("count")
    contexts = shorter.where(count >= rule.min_context)
    suffixes = shorter.where(count >= rule.min_count)
    bloom_filters = [build_bloom_filter(df, "gram") for df in (contexts, suffixes)]
    broadcast = texts.sparkSession.sparkContext.broadcast(bloom_filters)
    wave_counts = (
        _count_ngrams(texts, length, broadcast, wave) for wave in range(COUNTING_WAVES)
    )
    ngrams = reduce(
        DataFrame.union,
        [store(df.where(count >= rule.min_count)) for df in wave_counts],
    )
    broadcast.destroy()

    context_counts = contexts.selectExpr("gram as context", "count as seen")
    parent_probs = suffixes.selectExpr("gram as suffix", "chance as inherited")
    ngrams = skew_join(
        ngrams.withColumn("suffix", _extend_context_hash("parent")),
        parent_probs,
        ["suffix"],
        "inner",
    )
    return skew_join(store(ngrams.drop("suffix")), context_counts, ["context"], "inner")


def _retained_states(
    level: DataFrame, children: DataFrame | None, rule: SuffixTreeConfig
) -> DataFrame:
    """Return contexts that pass the divergence test or have a retained child, with backoff steps."""
    prob = col("chance")
    parent_prob = col("inherited")
    context_count = col("seen")
    remaining_mass = 1 - (F.sum("count") - DISCOUNT * F.count("*")) / context_count
    backoff_weight = remaining_mass / (1 - F.sum(parent_prob))
    divergence = F.sum(prob * log(prob / parent_prob)) + remaining_mass * log(
        backoff_weight
    )
    bic_penalty = rule.strictness * F.count("*") * log(context_count) / 2
    candidates = level.groupBy("context", "parent", "seen").agg(
        (context_count * divergence > bic_penalty).alias("diverges"),
        log10(backoff_weight).alias("step"),
    )
    if children is None:
        return candidates.where("diverges")
    parents = children.select(
        col("parent").alias("context"), lit(True).alias("has_child")
    )
    return candidates.join(parents.distinct(), "context", "left").where(
        "diverges or has_child"
    )


def _split_by_frequency(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split steps into the most frequent n-grams (at most `MAX_BROADCAST_GRAMS`) and the rest."""
    bucket = floor(log2("count") * 4)
    capacity = MAX_BROADCAST_GRAMS
    max_rare_bucket = -1
    for bucket_id, size in sorted(
        steps.groupBy(bucket).agg(F.count("*")).collect(), reverse=True
    ):
        capacity -= size
        if capacity < 0:
            max_rare_bucket = bucket_id
            break
    return steps.where(bucket > max_rare_bucket), steps.where(
        bucket <= max_rare_bucket
    ).drop("count")


def _sorted_steps(steps: DataFrame) -> list[np.ndarray]:
    """Collect the distinct n-gram hashes in ascending order, and the total step for each."""
    totals = steps.repartitionByRange("gram").groupBy("gram").sum("step")
    return [column.to_numpy() for column in totals.orderBy("gram").toArrow().columns]


def _sum_common_steps(shared: Broadcast, depth: int, texts: pa.Array) -> pa.Array:
    """Sum each text's steps from the broadcast tables, and list its candidate rare n-grams."""
    root_table, non_root_table, rare_filter = shared.value
    ngrams, positions, offsets = _hash_ngrams(texts, depth + 1)
    sums = {"step": 0.0}
    rare_hashes = []
    rare_text_ids = []
    token_text_ids = segment_ids(offsets)
    is_candidate = np.ones(len(positions), bool)
    for length in range(1, depth + 2):
        end_indices = np.flatnonzero(is_candidate & (positions >= length - 1))
        text_ids = token_text_ids[end_indices]
        hashes = ngrams[length][end_indices]
        distinct, codes = _approx_deduplicate(hashes)
        sum_by_text = partial(np.bincount, text_ids, minlength=len(texts))
        is_common, steps = _find(*non_root_table, distinct)
        sums["step"] += sum_by_text(steps[codes])
        # A longer n-gram can only have a step if its context is a state, or if it is a state
        # itself, in which case its suffix is one too.
        may_be_rare = might_contain(rare_filter, distinct)
        may_have_step = np.zeros(len(positions), bool)
        may_have_step[end_indices] = (is_common | may_be_rare)[codes]
        is_candidate = np.roll(may_have_step, 1) | may_have_step & (length < depth)
        if length == 1:
            is_common, root_steps = _find(*root_table, distinct)
            sums = {
                "known": sum_by_text(is_common[codes]),
                "lift": sum_by_text(root_steps[codes]),
                **sums,
            }
        needs_join = (~is_common & may_be_rare)[codes]
        rare_hashes.append(hashes[needs_join])
        rare_text_ids.append(text_ids[needs_join])
    rare_hashes = np.concatenate(rare_hashes)
    rare_text_ids = np.concatenate(rare_text_ids)
    rare_offsets = sizes_to_offsets(np.bincount(rare_text_ids, minlength=len(texts)))
    rare_by_text = to_list_array(
        rare_hashes[np.argsort(rare_text_ids, kind="stable")], rare_offsets
    )
    return to_struct_array(tokens=np.diff(offsets), **sums, rest=rare_by_text)


def _approx_deduplicate(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes approximately sorted and deduplicated, and each input's index in them.

    Input positions are packed into the low bits because sort is several times faster than argsort.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    ordered = hashes[order]
    is_new = np.ones(len(order), bool)
    codes = np.empty_like(order)
    is_new[1:] = ordered[1:] != ordered[:-1]
    codes[order] = np.cumsum(is_new) - 1
    return ordered.compress(is_new), codes


def _find(
    keys: np.ndarray, steps: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in the sorted ``keys``, returning a match mask and steps (0 if absent)."""
    if not len(keys):
        return np.zeros(len(queries), bool), np.zeros(len(queries))
    indices = np.searchsorted(keys[:-1], queries)
    is_found = keys[indices] == queries
    return is_found, steps[indices] * is_found
