"""Benchmark contamination detection with a positional inverted index, entirely in Spark SQL.

The index is built without a shuffle and can be reused across benchmarks. For each window of a
benchmark item, the posting lists of its two rarest terms are shifted by the terms' offsets and
intersected, so the long posting lists of common words are never shuffled. Each remaining candidate
position is then verified against the window word by word.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    nvl,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from lapsewatch.llm.documents import (
    doc_key,
    null_to_empty,
    store,
    materialise_and_clean_up,
    temp_column_name,
)
from lapsewatch.operators.skew import skew_join

WINDOW_WORDS = 10
SLOP = 2

# Benchmark term rows are at most 32 bytes each. Above this count, use a salted shuffle join.
MAX_BROADCAST_TERMS = 2_000_000

# All ASCII characters other than letters and digits.
_DELIMITER_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def count_words(text: Column | str = "text") -> Column:
    return size(_split_words(text)).cast("long")


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write one posting (``term``, ``doc_key``, ``position``) per word, sorted by term per file.

    Words are delimited by ASCII punctuation, whitespace and control characters, with A-Z
    lower-cased. Terms are hashed; a collision can add a candidate, but never a false match.
    """
    postings_df = (
        docs.select(doc_key().alias("doc_key"), "text")
        .select("doc_key", posexplode(_split_words()).alias("position", "word"))
        .select(
            xxhash64(_ascii_lower(col("word"))).alias("term"), "doc_key", "position"
        )
    )
    return store(postings_df.sortWithinPartitions("term"), path)


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP,
    index: DataFrame | None = None,
    name: str = "matches",
) -> DataFrame:
    """Add column ``name`` with the sorted window matches from ``benchmark`` (``item_id``, ``text``).

    Each match has a ``start`` (0-based word offset), ``length``, ``distance`` and ``item_ids``.
    Distance 0 is an exact phrase match. In a proximity match, every word is within ``distance``, at
    most ``slop``, of its expected position relative to the rarest word. ``index`` is the output of
    `build_index` for these documents, and is built if omitted.

    An item shorter than ``window`` forms a single window. Null texts have no words and never match.
    An item with a null id matches but is omitted from ``item_ids``. Duplicate items count once, and
    duplicate documents get the same matches. Null ``doc_id``, empty inputs and extra columns are
    supported.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "A window needs at least one word, and the slop cannot be negative."
        )
    build_candidates = partial(_find_candidates, docs, benchmark, window, slop, index)
    candidates_df = materialise_and_clean_up(docs.sparkSession, build_candidates)
    key_col = temp_column_name()
    candidates_col = temp_column_name()
    joined_df = docs.join(
        candidates_df.toDF(key_col, candidates_col), doc_key() == col(key_col), "left"
    )
    # Wrap in a single-element array so that Spark tokenises the text once, not once per candidate.
    matches = transform(
        array(_normalised_words()),
        lambda words: _verify_candidates(words, col(candidates_col), slop),
    )[0]
    matches_or_empty = when(isnotnull(candidates_col), matches).otherwise(array())
    return joined_df.withColumn(name, matches_or_empty).drop(key_col, candidates_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop documents with any match from `find_matches`. By default only exact phrases count."""
    matches_col = temp_column_name()
    matches_df = find_matches(docs, benchmark, window, slop, name=matches_col)
    return matches_df.filter(size(matches_col) == 0).drop(matches_col)


def count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match."""
    positions = transform(
        matches, lambda match: sequence(match.start, match.start + match.length - 1)
    )
    return size(array_distinct(flatten(positions))).cast("long")


def matched_item_ids(matches: Column) -> Column:
    return array_distinct(flatten(matches["item_ids"]))


def _split_words(text: Column | str = "text") -> Column:
    return array_remove(split(null_to_empty(text), _DELIMITER_PATTERN), "")


def _ascii_lower(word: Column) -> Column:
    """Lower-case A-Z only, using the much faster ``lower`` for pure ASCII words."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def _normalised_words() -> Column:
    return transform(_split_words(), _ascii_lower)


def _find_candidates(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    index: DataFrame | None,
) -> DataFrame:
    """Find, per ``doc_key``, the positions where a window's two rarest terms align within ``slop``."""
    index = build_index(docs) if index is None else index
    windows_df = store(_benchmark_windows(benchmark, window))
    probes_df = store(_rarest_terms(windows_df, index))
    shifted_postings_df = store(
        _lookup_postings(index, probes_df).select(
            "doc_key",
            "window",
            "rank",
            (col("position") - col("offset")).alias("start"),
        )
    )
    start = col("start")
    rarest_df = shifted_postings_df.filter("rank = 0").select(
        "doc_key",
        "window",
        start,
        explode(sequence(start - slop, start + slop)).alias("near"),
    )
    second_rarest_df = shifted_postings_df.filter("rank = 1").select(
        "doc_key", "window", start.alias("near")
    )
    candidates_df = (
        rarest_df.join(second_rarest_df, second_rarest_df.columns, "left_semi")
        .drop("near")
        .distinct()
    )
    return (
        skew_join(store(candidates_df), windows_df, ["window"], "inner")
        .groupBy("doc_key")
        .agg(collect_list(struct("start", "words", "item_ids")).alias("places"))
    )


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def build_sliding_windows(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(words, start, window))

    windows = explode(transform(array(_normalised_words()), build_sliding_windows)[0])
    return (
        benchmark.select("item_id", windows.alias("words"))
        .filter(size("words") > 0)
        .groupBy("words")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("window", xxhash64("words"))
    )


def _rarest_terms(windows_df: DataFrame, index: DataFrame) -> DataFrame:
    """Return the two rarest terms (``rank`` 0 and 1) of each window, with their offsets.

    Windows that contain a term missing from the index are skipped.
    """
    terms_df = windows_df.select(
        "window", posexplode("words").alias("offset", "word")
    ).select("window", "offset", xxhash64("word").alias("term"))
    distinct_terms_df = store(terms_df.select("term").distinct())
    frequencies_df = (
        _lookup_postings(index.select("term"), distinct_terms_df)
        .groupBy("term")
        .count()
    )
    term_entry = struct(nvl("count", lit(0)).alias("frequency"), "offset", "term")
    ranked_df = (
        terms_df.join(frequencies_df, "term", "left")
        .groupBy("window")
        .agg(sort_array(collect_list(term_entry)).alias("terms"))
    )
    rarest = col("terms")[0]
    rarest_pair = array(rarest, nvl(get("terms", 1), rarest))
    return (
        ranked_df.filter(rarest["frequency"] > 0)
        .select("window", posexplode(rarest_pair).alias("rank", "probe"))
        .select("window", "rank", "probe.offset", "probe.term")
    )


def _lookup_postings(index: DataFrame, terms_df: DataFrame) -> DataFrame:
    if terms_df.count() <= MAX_BROADCAST_TERMS:
        return index.join(broadcast(terms_df), "term")
    return skew_join(index, terms_df, ["term"], "inner")


def _verify_candidates(words: Column, places: Column, slop: int) -> Column:
    """Keep candidates where every word matches within ``slop``, with the maximum displacement."""

    def compute_displacement(word: Column, position: Column) -> Column:
        shifts = sorted(range(-slop, slop + 1), key=abs)
        distances = (
            when(get(words, position + shift) == word, abs(shift)) for shift in shifts
        )
        return coalesce(*distances, lit(slop + 1))

    def build_match(candidate: Column) -> Column:
        displacements = transform(
            candidate.words,
            lambda word, offset: compute_displacement(word, candidate.start + offset),
        )
        return struct(
            candidate.start.alias("start"),
            size(candidate.words).alias("length"),
            array_max(displacements).alias("distance"),
            candidate.item_ids.alias("item_ids"),
        )

    return sort_array(
        F.filter(transform(places, build_match), lambda match: match.distance <= slop)
    )
