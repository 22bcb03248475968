"""Vectorized XXH3 word hashing that works on raw bytes without materializing the words.

XXH3 has a short code path for each of three length ranges up to 16 bytes, which cover most words.
"""

import numpy as np
import pyarrow as pa
import xxhash

# The leading bytes of XXH3's default secret.
_XXH3_SECRET = np.frombuffer(
    bytes.fromhex(
        "b8fe6c3923a44bbe7c01812cf721ad1cded46de9839097db7240a4a4"
        "b7b3671fcb79e64eccc0e578825ad07dccff7221b8084674f743248e"
    ),
    "<u8",
).tolist()
_LOW_32_MASK = 0xFFFFFFFF
_WORDS_PER_CHUNK = 1 << 15


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the same ``hashes()`` and ``bounds`` as `batches.split_words`, for non-null texts."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    content = b" ".join([b"", *encoded, b" " * 8])
    data = np.frombuffer(content, np.uint8)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    hashes = np.empty(len(starts), np.uint64)
    for offset in range(0, len(starts), _WORDS_PER_CHUNK):
        chunk = slice(offset, offset + _WORDS_PER_CHUNK)
        hashes[chunk] = _hash_spans(
            content, starts[chunk], stops[chunk] - starts[chunk]
        )
    return hashes, np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
    )


def _hash_spans(content: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    eight_from = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    hashes = np.empty(len(starts), np.uint64)
    for min_len, max_len, hash_fn in (
        (1, 3, _hash_len_1_to_3),
        (4, 8, _hash_len_4_to_8),
        (9, 16, _hash_len_9_to_16),
    ):
        indices = np.flatnonzero((sizes >= min_len) & (sizes <= max_len))
        hashes[indices] = hash_fn(eight_from, starts[indices], sizes[indices])
    indices = np.flatnonzero(sizes > 16)
    spans = zip(starts[indices].tolist(), sizes[indices].tolist())
    long_hashes = (
        xxhash.xxh3_64_intdigest(content[start : start + size]) for start, size in spans
    )
    hashes[indices] = np.fromiter(long_hashes, np.uint64, len(indices))
    return hashes


def _hash_len_1_to_3(
    eight_from: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first, middle, last = (
        eight_from[starts + i] & 0xFF for i in (0, sizes >> 1, sizes - 1)
    )
    state = first << 16 | middle << 24 | last | sizes.view(np.uint64) << 8
    state ^= (_XXH3_SECRET[0] ^ _XXH3_SECRET[0] >> 32) & _LOW_32_MASK
    state *= 0xC2B2AE3D27D4EB4F
    state = (state ^ state >> 29) * 0x165667B19E3779F9
    return state ^ state >> 32


def _hash_len_4_to_8(
    eight_from: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    state = eight_from[starts] << 32 | eight_from[starts + sizes - 4] & _LOW_32_MASK
    state ^= _XXH3_SECRET[1] ^ _XXH3_SECRET[2]
    state = (
        state ^ (state << 49 | state >> 15) ^ (state << 24 | state >> 40)
    ) * 0x9FB21C651E98DF25
    state = (state ^ (state >> 35) + sizes.view(np.uint64)) * 0x9FB21C651E98DF25
    return state ^ state >> 28


def _hash_len_9_to_16(
    eight_from: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    head = eight_from[starts] ^ (_XXH3_SECRET[3] ^ _XXH3_SECRET[4])
    tail = eight_from[starts + sizes - 8] ^ (_XXH3_SECRET[5] ^ _XXH3_SECRET[6])
    state = (
        sizes.view(np.uint64)
        + head.byteswap()
        + tail
        + (head * tail ^ _multiply_high_64(head, tail))
    )
    state = (state ^ state >> 37) * 0x165667919E3779F9
    return state ^ state >> 32


def _multiply_high_64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the upper 64 bits of the 128-bit product."""
    cross_1 = (left >> 32) * (right & _LOW_32_MASK) + (
        (left & _LOW_32_MASK) * (right & _LOW_32_MASK) >> 32
    )
    cross_2 = (left & _LOW_32_MASK) * (right >> 32) + (cross_1 & _LOW_32_MASK)
    return (left >> 32) * (right >> 32) + (cross_1 >> 32) + (cross_2 >> 32)
