"""FracMinHash (scaled MinHash) sketches, whose size grows with the document (Irber et al. 2022).

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. All documents
sample the same shingles, so sketches can be merged by union and can estimate containment between
texts of very different lengths.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    concat,
    conv,
    explode,
    lit,
    lower,
    lpad,
    nvl,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
)

from lapsewatch.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_text_batches,
    splitmix64,
    split_words,
)

_HASH_RANGE = 1 << 63


@dataclass(frozen=True)
class Sketcher:
    """Builds and merges sketches. Sketches are only comparable if built with the same settings.

    The column functions are row-wise: duplicate rows get the same result and other columns are
    ignored.
    """

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.scale < 1 or self.shingle_words < 1:
            raise ValueError("The scale and the shingle length must be at least 1.")

    @property
    def largest_hash(self) -> int:
        return _HASH_RANGE // self.scale - 1

    def sketch(self, text: Column | str = "text") -> Column:
        """Return the distinct sampled shingle hashes of a text, in ascending order.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer
        than ``shingle_words`` words is a single shingle. If all hashes exceed the threshold, the
        smallest is kept as a fallback so that short texts remain distinguishable. The sketch is
        empty only if the text is null or has no words.
        """
        threshold = self.largest_hash
        shingle_words = self.shingle_words

        def sample_hashes(hashes: np.ndarray) -> np.ndarray:
            hashes = hashes[: max(len(hashes) - shingle_words + 1, 1)]
            return np.unique(
                hashes[hashes <= max(threshold, hashes.min(initial=_HASH_RANGE - 1))]
            )

        def sketch_batch(texts: pa.Array) -> pa.Array:
            hashes, offsets = _shingle_hashes(texts, shingle_words)
            sketches = [
                sample_hashes(hashes[start:stop]) for start, stop in pairwise(offsets)
            ]
            return to_list_array(
                np.concatenate(sketches),
                sizes_to_offsets([len(sketch) for sketch in sketches]),
            )

        return map_text_batches(sketch_batch, "array<long>", text)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a single sketch of the union of their shingles."""
        union = sort_array(array_distinct(concat(*sketches)))
        return F.filter(union, lambda value, i: (value <= self.largest_hash) | (i == 0))

    def merge_groups(
        self, df: DataFrame, sketch: Column, by: Sequence[str]
    ) -> DataFrame:
        """Merge sketches by group (e.g. source), returning one row per group and sampled ``hash``."""
        return df.select(*by, explode(self._sampled(sketch)).alias("hash")).distinct()

    def shingle_count(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        return size(self._sampled(sketch)).cast("long") * self.scale

    def _sampled(self, sketch: Column) -> Column:
        return F.filter(sketch, lambda value: value <= self.largest_hash)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    A text with no words is contained only in another text with no words. A query so short that its
    sketch is just a fallback hash matches only references with the same fallback hash; lower the
    scale for such queries.
    """
    fraction = try_divide(size(array_intersect(query, reference)), size(query))
    return nvl(fraction, (size(reference) == 0).cast("double"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles. Returns 1 if neither has words."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return nvl(try_divide(size(intersection), size(union)), lit(1.0))


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(array_join(transform(sketch, lambda x: lpad(F.hex(x), 16, "0")), ""))


def from_hex(hex_string: Column) -> Column:
    hashes = regexp_extract_all(hex_string, lit(".{16}"), 0)
    return transform(hashes, lambda x: conv(x, 16, 10).cast("long"))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 63-bit hash of the shingle starting at each word, and each text's word offsets.

    Shingles are truncated at the end of their text.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    words_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(word_hashes)
    )
    hashes = word_hashes
    for offset in range(1, shingle_words):
        hashes = splitmix64(hashes) + np.roll(word_hashes, -offset) * (
            words_remaining > offset
        )
    return (splitmix64(hashes) >> 1).view(np.int64), words.bounds
