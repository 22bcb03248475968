"""Language identification for mixed-language (code-switched) text.

A word is a run of letters in one script, and its candidates are the languages seen in that script.
Each candidate is scored by naive Bayes over hashed character n-grams. Viterbi decoding with a
penalty per language switch then assigns a language to every word, which gives the spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, struct

from lapsewatch.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_text_batches,
    segment_sums,
    iter_slices,
    to_struct_array,
)
from lapsewatch.llm.documents import null_to_empty, temp_column_name, with_struct_fields

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.5

# The model has at most MAX_LANGUAGES rows of 2 ** BUCKET_BITS floats: 64 MB.
MAX_LANGUAGES = 256
BUCKET_BITS = 16

# Widely used Unicode scripts. Letters from all other scripts share one fallback class.
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Gujarati",
    "Gurmukhi",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Kannada",
    "Katakana",
    "Khmer",
    "Lao",
    "Latin",
    "Malayalam",
    "Mongolian",
    "Myanmar",
    "Oriya",
    "Sinhala",
    "Tamil",
    "Telugu",
    "Thaana",
    "Thai",
    "Tibetan",
)

_NO_LETTER, _MARK, _OTHER_SCRIPT, _FIRST_SCRIPT = range(4)
_NUM_CHAR_CLASSES = _FIRST_SCRIPT + len(SCRIPTS)
_NUM_BUCKETS = 1 << BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_MIN_SCRIPT_SHARE = 0.01
_POOLED_SHARE = 0.01
# Cap each word's contribution so that a single loanword does not start a new span.
_MAX_LOG_LIKELIHOOD_RATIO = 8.0
_EXCLUDED_SCORE = -1e4


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log priors, script masks (``writes``) and n-gram log probabilities."""

    languages: tuple[str, ...]
    priors: np.ndarray
    writes: np.ndarray
    grams: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageProfiles:
        """Fit on the ``text`` of every row with a non-null ``lang``, including duplicate rows.

        Raises ValueError if there are more than `MAX_LANGUAGES` distinct labels. Without any
        labels, the model has no languages.
        """
        labelled = docs.filter(isnotnull("lang")).select(
            null_to_empty().alias("text"), "lang"
        )
        doc_counts = dict(
            labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang.")
        languages = tuple(sorted(doc_counts))
        count_partition = partial(_count_features, languages, _build_script_table())
        cells = (
            labelled.mapInArrow(count_partition, "cell long, count long")
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_CHAR_CLASSES))
        counts.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
        ngram_counts = counts[:, :_NUM_BUCKETS]
        script_counts = counts[:, _NUM_BUCKETS:]
        # Smooth towards the pooled counts so that an unseen n-gram favours no language.
        pooled = _normalise_counts(ngram_counts.sum(0) + 1)
        return cls(
            languages,
            np.log(
                _normalise_counts(np.array([doc_counts[lang] for lang in languages]))
            ),
            _normalise_counts(script_counts) >= _MIN_SCRIPT_SHARE,
            np.log(
                (1 - _POOLED_SHARE) * _normalise_counts(ngram_counts)
                + _POOLED_SHARE * pooled,
                dtype=np.float32,
            ),
        )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans``, computed from ``text`` only.

    Each span has a ``start`` and an exclusive ``end``, both in code points, and a ``lang``. The
    prediction is the language whose spans cover the most letters, weighted by span probability, and
    the score is that weighted count as a fraction of all letters. Ties go to the language that
    sorts first. Letters in an unknown script count towards no language; a text with only such
    letters gets the most common language with score 0.

    Null texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if
    the model has no languages. Rows are scored independently, regardless of their other columns.
    """
    return with_struct_fields(docs, _language_id_column(docs, profiles, switch_penalty))


def filter_identified_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that `identify_languages` assigns a language with at least ``min_score``.

    The rows are returned unchanged.
    """
    temp_col = temp_column_name()
    prediction = col(temp_col)
    is_identified = (prediction["lang_pred"] != UNDETERMINED) & (
        prediction["lang_score"] >= min_score
    )
    scored = docs.withColumn(
        temp_col, _language_id_column(docs, profiles, SWITCH_PENALTY)
    )
    return scored.filter(is_identified).drop(temp_col)


def viterbi_spans(
    scores: np.ndarray,
    codes: np.ndarray,
    bounds: np.ndarray,
    priors: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode a batch of texts and return each span's first word index and language.

    The emission scores of word ``i`` are ``scores[codes[i]]``. All texts are decoded in lockstep,
    one word position at a time.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    active_counts = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
    positions = bounds[:-1][order]
    rows = np.arange(len(order))
    # Per text and language: the score of the best path ending in it, and its last span's start.
    path_scores = np.tile(priors, (len(order), 1))
    span_starts = np.repeat(positions[:, None], len(priors), 1)
    best_langs, backpointers = np.zeros((2, len(codes)), np.int64)
    for n in active_counts.tolist():
        if n < len(positions):
            positions = positions[:n]
            rows = rows[:n]
            path_scores = path_scores[:n]
            span_starts = span_starts[:n]
        path_scores += scores.take(codes.take(positions), 0)
        best_langs[positions] = best = path_scores.argmax(1)
        backpointers[positions] = span_starts[rows, best]
        switch_scores = path_scores[rows, best, None] - penalty
        positions += 1
        np.copyto(span_starts, positions[:, None], where=path_scores < switch_scores)
        np.maximum(path_scores, switch_scores, out=path_scores)

    languages = np.full(len(codes), -1)
    ends, text_starts = bounds[1:], bounds[:-1]
    while (unfinished := ends > text_starts).any():
        last_words = ends[unfinished] - 1
        text_starts = text_starts[unfinished]
        ends = backpointers[last_words]
        languages[ends] = best_langs[last_words]
    starts = np.flatnonzero(languages >= 0)
    return starts, languages[starts]


class _WordTable(NamedTuple):
    """Word offsets for a batch of texts, plus the code points and script of each distinct word."""

    bounds: np.ndarray
    starts: np.ndarray
    codes: np.ndarray
    letters: np.ndarray
    sizes: np.ndarray
    scripts: np.ndarray


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    all_chars = "".join(map(chr, range(0x110000)))
    patterns = {_MARK: r"\p{M}+", _OTHER_SCRIPT: r"\p{L}+"}
    for char_class, script in enumerate(SCRIPTS, _FIRST_SCRIPT):
        patterns[char_class] = rf"(?V1)[\p{{Script={script}}}&&\p{{L}}]+"
    table = np.full(len(all_chars), _NO_LETTER, np.uint8)
    for char_class, pattern in patterns.items():
        for match in regex.finditer(pattern, all_chars):
            table[match.start() : match.end()] = char_class
    return table


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(-1, keepdims=True), 1)


def _find_words(texts: pa.Array, script_table: np.ndarray) -> _WordTable:
    joined = "\n".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    scripts = script_table[code_points]
    # Combining marks inherit the class of their base character.
    marks = np.flatnonzero(scripts == _MARK)
    base_positions = np.where(scripts[marks - 1] != _MARK, marks - 1, 0)
    scripts[marks] = scripts[np.maximum.accumulate(base_positions)]

    edges = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    edges = edges if len(edges) else np.zeros(1, np.int64)
    is_word = scripts[edges[:-1]] != _NO_LETTER
    buffers = [
        None,
        pa.py_buffer(edges * code_points.itemsize),
        pa.py_buffer(code_points),
    ]
    runs = pa.Array.from_buffers(pa.large_binary(), len(is_word), buffers)
    words = runs.filter(is_word).dictionary_encode()
    letters = np.frombuffer(
        b"".join(words.dictionary.to_numpy(zero_copy_only=False)), np.uint32
    )
    sizes = pc.binary_length(words.dictionary).to_numpy() // code_points.itemsize

    starts = edges[:-1][is_word] - 1
    text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    bounds = np.searchsorted(starts, text_starts)
    starts -= np.repeat(text_starts[:-1], np.diff(bounds))
    first_letters = letters[sizes_to_offsets(sizes)[:-1]]
    codes = words.indices.to_numpy()
    return _WordTable(
        bounds, starts, codes, letters, sizes, script_table[first_letters]
    )


def _ngram_buckets(words: _WordTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the distinct-word id and hash bucket of every n-gram.

    Words are padded with a boundary symbol at both ends.
    """
    word_ids = np.repeat(np.arange(len(words.sizes)), words.sizes + 2)
    padded = np.ones(len(word_ids), np.uint64)
    padded[1:-1][word_ids[:-2] == word_ids[2:]] = words.letters
    hashes = np.zeros(len(word_ids) + 1, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + padded[offset:]) * np.uint64(0x9E3779B97F4A7C15)
        within_word = word_ids[: len(hashes)] == word_ids[offset:]
        yield word_ids[offset:][within_word], (
            hashes[within_word] >> 64 - BUCKET_BITS
        ).view(np.int64)


def _count_features(
    languages: tuple[str, ...],
    script_table: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count one partition's n-grams and letters per script, and yield the non-zero matrix cells."""
    counts = np.zeros((len(languages), _NUM_BUCKETS + _NUM_CHAR_CLASSES))
    for docs in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        for language in docs["lang"].unique():
            words = _find_words(
                docs["text"].filter(pc.equal(docs["lang"], language)), script_table
            )
            word_counts = np.bincount(words.codes).astype(float)
            row = counts[languages.index(language.as_py())]
            row[_NUM_BUCKETS:] += np.bincount(
                words.scripts, word_counts * words.sizes, _NUM_CHAR_CLASSES
            )
            for word_ids, buckets in _ngram_buckets(words):
                row[:_NUM_BUCKETS] += np.bincount(
                    buckets, word_counts[word_ids], _NUM_BUCKETS
                )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.flat[cells].astype(np.int64)})


def _word_scores(words: _WordTable, profiles: SimpleNamespace) -> np.ndarray:
    """Return the log likelihood per distinct word and language, relative to the best candidate."""
    candidates = profiles.writes[:, words.scripts]
    scores = np.zeros(candidates.shape, np.float32)
    for word_ids, buckets in _ngram_buckets(words):
        for language in np.flatnonzero(candidates.any(1)):
            log_probs = profiles.grams[language][buckets]
            scores[language] += np.bincount(word_ids, log_probs, len(words.sizes))
    best = scores.max(0, where=candidates, initial=-np.inf)
    # The n-grams overlap, so each letter has been counted once per n-gram length.
    log_ratios = np.maximum(
        (scores - best) / _MAX_NGRAM_LENGTH, -_MAX_LOG_LIKELIHOOD_RATIO
    )
    excluded_scores = np.where(
        candidates.any(0), np.float32(_EXCLUDED_SCORE), np.float32(0)
    )
    return np.ascontiguousarray(np.where(candidates, log_ratios, excluded_scores).T)


def _language_id_column(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float
) -> Column:
    spans_type = "array<struct<start: int, end: int, lang: string>>"
    return_type = (
        f"struct<lang_pred: string, lang_score: double, lang_spans: {spans_type}>"
    )
    if not profiles.languages:
        return struct(lit(UNDETERMINED), lit(0.0), array()).cast(return_type)
    # Broadcast plain values, since executors cannot unpickle a class they do not have installed.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vars(profiles), _build_script_table())
    )

    def predict_batch(texts: pa.Array) -> pa.Array:
        fields, script_table = broadcast_model.value
        return _predict_languages(
            _find_words(texts, script_table), SimpleNamespace(**fields), penalty
        )

    return map_text_batches(predict_batch, return_type, "text")


def _predict_languages(
    words: _WordTable, profiles: SimpleNamespace, penalty: float
) -> pa.Array:
    scores = _word_scores(words, profiles)
    first_words, languages = viterbi_spans(
        scores, words.codes, words.bounds, profiles.priors, penalty
    )
    edges = np.append(first_words, len(words.codes))
    span_scores = np.stack(
        [segment_sums(lang_scores[words.codes], edges) for lang_scores in scores.T], 1
    )
    span_scores += profiles.priors
    span_probs = _normalise_counts(
        np.exp(span_scores - span_scores.max(1, keepdims=True))
    )

    sizes = words.sizes[words.codes]
    is_known = profiles.writes.any(0)[words.scripts][words.codes]
    is_chosen = languages[:, None] == np.arange(len(profiles.languages))
    span_bounds = np.searchsorted(first_words, words.bounds)
    coverage = segment_sums(
        span_probs * is_chosen * segment_sums(sizes * is_known, edges)[:, None],
        span_bounds,
    )
    n_letters = segment_sums(sizes, words.bounds)
    best = np.where(coverage.any(1), coverage.argmax(1), profiles.priors.argmax())

    names = pa.array([*profiles.languages, UNDETERMINED])
    ends = (words.starts + sizes)[edges[1:] - 1]
    spans = to_struct_array(
        start=words.starts[first_words], end=ends, lang=names.take(languages)
    )
    return to_struct_array(
        lang_pred=names.take(np.where(n_letters > 0, best, len(profiles.languages))),
        lang_score=np.minimum(coverage.max(1) / np.maximum(n_letters, 1), 1.0),
        lang_spans=to_list_array(spans, span_bounds),
    )
