"""Shared executor-side helpers for size-bounded Arrow batching and word tokenisation."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lapsewatch.llm.documents import null_to_empty

SLICE_BYTES = 1 << 22


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``, excluding each slice's first text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded batches of whole texts, with null as empty."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice]).cast(arrow_type)
                for row_slice in iter_slices(texts)
            ]
        )

    # Mark as nondeterministic so that Catalyst does not re-evaluate the UDF in a downstream filter.
    return arrow_udf(apply_to_slices, return_type).asNondeterministic()(
        null_to_empty(text)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of about ``target_rows``, never splitting a key."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while buffer.num_rows > target_rows:
            keys = buffer[key].to_numpy()
            next_key_offsets = np.flatnonzero(
                keys[target_rows:] != keys[target_rows - 1]
            )
            if not len(next_key_offsets):
                break
            yield buffer[: target_rows + next_key_offsets[0]]
            buffer = buffer[target_rows + next_key_offsets[0] :]
    if buffer is not None and buffer.num_rows:
        yield buffer


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to spread unsigned 64-bit values evenly over their range."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    words = tokens.values.filter(non_empty).dictionary_encode()
    offsets = sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)
