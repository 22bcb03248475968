"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array, for one shard.

Based on Nong, Zhang and Chan (2009), and Kärkkäinen, Manzini and Puglisi (2009). A text is an
array of non-negative symbols terminated by a unique zero sentinel.
"""

import numpy as np

# Below this many slots, a Python loop is faster than a dozen NumPy calls.
_MIN_VECTORISED_SLOTS = 96


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(text, is_s_type)
    approx_sa = buckets.induce(lms_starts[np.argsort(text[lms_starts], kind="stable")])
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[approx_sa[is_lms[approx_sa]]]
    lms_ranks = _rank_lms_substrings(text, lms_starts, lms_order)
    if lms_ranks.max() + 1 < len(lms_ranks):
        lms_order = suffix_array(lms_ranks)
    return buckets.induce(lms_starts[lms_order])


def permuted_lcp_array(
    text: np.ndarray, sa: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in ``sa`` (phi) and their LCP length, in text order."""
    phi = np.empty_like(sa)
    phi[sa] = np.roll(sa, 1)
    # If the same symbol precedes both suffixes, their LCP is the previous position's minus one,
    # so only the remaining (irreducible) positions need comparing.
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(prev_symbols != prev_symbols[phi])
    match_ends = np.zeros(len(text), np.int32)
    suffixes = irreducible
    neighbours = phi[irreducible].astype(np.intp)
    lcp = 0
    while len(suffixes):
        matches = text[lcp:][suffixes] == text[lcp:][neighbours]
        mismatched = suffixes[~matches]
        match_ends[mismatched] = mismatched + lcp
        suffixes = suffixes[matches]
        neighbours = neighbours[matches]
        lcp = lcp + 1
    return phi, np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32)


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those smaller than the next suffix.

    A run of equal symbols takes the type of its last position.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = (text[:-1] < text[1:])[run_ends]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, in text order."""
    lengths = np.diff(lms_starts, append=lms_starts[-1])[lms_order]
    positions = lms_starts[lms_order]
    differs = np.ones(len(lms_starts) - 1, bool)
    pairs = np.flatnonzero(lengths[:-1] == lengths[1:])
    differs[pairs] = False
    offset = 0
    while len(pairs):
        matches = text[offset:][positions[pairs]] == text[offset:][positions[1:][pairs]]
        differs[pairs[~matches]] = True
        pairs = pairs[matches & (lengths[pairs] > offset)]
        offset += 1
    ranks = np.zeros(len(lms_starts), np.min_scalar_type(differs.sum()))
    ranks[lms_order[1:]] = np.cumsum(differs)
    return ranks


class _Buckets:
    """Suffix array buckets, one per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self.text = text
        self.sizes = np.bincount(text)
        self.ends = np.cumsum(self.sizes)
        self.larger = np.bincount(text[~is_s_type], minlength=len(self.sizes))
        # Target bucket of suffix i - 1 in each pass, or -1 if the pass skips it. The downward
        # (S-type) pass reuses the upward (L-type) logic with slots and buckets reversed.
        symbols = text[:-1].astype(np.int32)
        self.upward = np.insert(np.where(is_s_type[:-1], -1, symbols), 0, -1)
        self.downward = np.insert(
            np.where(is_s_type[:-1], len(self.sizes) - 1 - symbols, -1), 0, -1
        )

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        # Suffix 0 induces nothing, so 0 can also mark an empty slot.
        sa = np.zeros(len(self.text), np.int32)
        symbols = self.text[lms_suffixes]
        lms_ends = np.cumsum(np.bincount(symbols, minlength=len(self.sizes)))
        sa[np.arange(len(lms_suffixes)) + (self.ends - lms_ends)[symbols]] = (
            lms_suffixes
        )
        _induce_sort(sa, self.upward, self.ends - self.sizes, self.larger)
        tails = len(sa) - self.ends
        s_counts = self.sizes - self.larger
        _induce_sort(sa[::-1], self.downward, tails[:0:-1], s_counts[:0:-1])
        return sa


def _induce_sort(
    sa: np.ndarray, targets: np.ndarray, heads: np.ndarray, counts: np.ndarray
) -> None:
    """Scan ``sa`` once, appending each suffix's predecessor in the text to its bucket.

    All slots before the first one still to be filled are final, so they are processed as a batch.
    """
    stops = heads + counts
    unfilled = bytearray((counts > 0).tobytes())
    sa_view, targets_view, heads_view, stops_view = map(
        memoryview, (sa, targets, heads, stops)
    )
    end, first_unfilled = 0, unfilled.find(1)
    while first_unfilled >= 0:
        start, end = end, heads_view[first_unfilled]
        if end - start < _MIN_VECTORISED_SLOTS:
            for suffix in sa_view[start:end]:
                if (bucket := targets_view[suffix]) >= 0:
                    slot = heads_view[bucket]
                    sa_view[slot], heads_view[bucket] = suffix - 1, slot + 1
                    unfilled[bucket] = slot + 1 < stops_view[bucket]
        else:
            updated = _append_predecessors(sa[start:end], sa, targets, heads)
            np.frombuffer(unfilled, bool)[updated] = heads[updated] < stops[updated]
        first_unfilled = unfilled.find(1, first_unfilled)


def _append_predecessors(
    suffixes: np.ndarray, sa: np.ndarray, targets: np.ndarray, heads: np.ndarray
) -> np.ndarray:
    """Run the inner loop of `_induce_sort` in vectorised form and return the updated buckets."""
    buckets = targets.take(suffixes)
    inducing = (buckets >= 0).nonzero()[0]
    sort_keys = np.left_shift(buckets.take(inducing), 32, dtype=np.int64) | inducing
    sort_keys.sort()
    buckets = sort_keys >> 32
    edges = np.ones(len(buckets) + 1, bool)
    np.not_equal(buckets[1:], buckets[:-1], out=edges[1:-1])
    edges = edges.nonzero()[0]
    updated = buckets.take(edges[:-1])
    counts = edges[1:] - edges[:-1]
    slots = (heads[updated] - edges[:-1]).repeat(counts) + np.arange(len(buckets))
    sa[slots] = suffixes[sort_keys & 0xFFFFFFFF] - 1
    heads[updated] += counts
    return updated
