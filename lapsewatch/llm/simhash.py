"""Near-duplicate clustering with SimHash fingerprints and pivot distance tables.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
between their distances to any pivot. Each task precomputes the distances to 64 pivots, prunes pairs
whose largest difference exceeds the threshold, and computes the exact distance for the rest.

Fingerprints are bucketed using the pigeonhole principle: if at most ``d`` bits differ, then at
least one of ``d + 1`` disjoint bands of bits is identical. Oversized buckets are split recursively
on the bits that vary within them, so no edge is missed at any scale.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    struct,
    xxhash64,
)

from lapsewatch.llm.batches import map_text_batches, rebatch_by_key
from lapsewatch.llm.components import connected_components, merge_labels
from lapsewatch.llm.documents import (
    KEY_COLUMNS,
    join_on_doc_key,
    select_with_key,
    store,
    materialise_and_clean_up,
    temp_column_name,
)
from lapsewatch.operators.skew import skew_join
from lapsewatch.session import get_task_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BUCKET_CAPACITY = 2048

# The rows of a Hadamard matrix. They are orthogonal, so for fingerprints at Hamming distance d,
# the distances to some pivot differ by at least sqrt(d).
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(64)],
    np.uint64,
)

_ROWS_PER_TABLE = 1 << 15


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's SimHash as a signed long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text or one with no words has fingerprint 0.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        digests = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
        )
        hashes = np.fromiter(digests, np.uint64)
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_text, texts.cast(pa.binary()).to_pylist()), pa.int64())

    return map_text_batches(hash_batch, "long", text)


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest ``doc_id``, which is null only if all of its
    IDs are null. Null and empty texts are clustered like any others, and duplicate rows get the
    same result. Only ``doc_id`` and ``text`` are read, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    return skew_join(
        fingerprints,
        _select_representatives(fingerprints, max_distance),
        ["fingerprint"],
    ).select("doc_id", "fingerprint", col("keeper.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster from `near_duplicate_classes`.

    Ties are broken by a hash of the text. If rows match on both, exactly one is kept.
    """
    representatives = _select_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    retained_keys = (
        representatives.filter("fingerprint = keeper.fingerprint")
        .select("keeper.*")
        .select(*KEY_COLUMNS)
    )
    key_col = temp_column_name()
    retained_df = join_on_doc_key(
        docs, retained_keys, lambda matched: {key_col: matched["doc_key"]}, "inner"
    )
    return retained_df.dropDuplicates([key_col, "doc_id"]).drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``high``, ``low``) that connect distinct, near-duplicate ``fingerprint`` values.

    The edges give the same connected components as the full set of near-duplicate pairs. Each task
    emits only a spanning forest of its matches, so a dense cluster yields few edges.
    """
    if not 0 <= max_distance < BUCKET_CAPACITY.bit_length():
        raise ValueError(
            f"The distance must be from 0 to {BUCKET_CAPACITY.bit_length() - 1} bits."
        )
    return (
        _bounded_buckets(fingerprints.select("fingerprint"), max_distance + 1)
        .repartition(get_task_count(fingerprints.sparkSession), "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_search_buckets, max_distance), "high long, low long")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return store(
        select_with_key(docs, fingerprint("text", shingle_words).alias("fingerprint"))
    )


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to the first document of its cluster, as ``keeper``."""

    def build_representatives() -> DataFrame:
        sort_key = struct(
            isnull("doc_id").alias("unnamed"), *KEY_COLUMNS, "fingerprint"
        )
        first_docs = store(
            fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper"))
        )
        components = connected_components(
            find_near_duplicate_edges(first_docs, max_distance)
        )
        clusters = store(
            first_docs.join(
                components, col("fingerprint") == col("high"), "left"
            ).select(
                "fingerprint", "keeper", coalesce("low", "fingerprint").alias("root")
            )
        )
        representatives = clusters.groupBy("root").agg(F.min("keeper").alias("keeper"))
        return skew_join(clusters.drop("keeper"), representatives, ["root"]).drop(
            "root"
        )

    return materialise_and_clean_up(fingerprints.sparkSession, build_representatives)


def _bounded_buckets(fingerprints: DataFrame, parts: int) -> DataFrame:
    """Assign fingerprints to size-bounded buckets so that each near-duplicate pair shares one."""
    bounded_dfs = []
    bucketed_df = _split_buckets(
        fingerprints.withColumn(
            "masks", lit(_build_band_masks(-1, parts)).cast("array<long>")
        )
    )

    @arrow_udf("array<long>")
    def band_masks_udf(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            [_build_band_masks(bits, parts) for bits in varying_bits.to_pylist()],
            pa.list_(pa.int64()),
        )

    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_buckets = store(
            bucketed_df.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > BUCKET_CAPACITY)
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, bounded_dfs, bucketed_df)
        split_masks = store(
            oversized_buckets.select("bucket", band_masks_udf("varying").alias("masks"))
        )
        bounded_dfs.append(skew_join(bucketed_df, split_masks, ["bucket"], "left_anti"))
        bucketed_df = store(
            _split_buckets(skew_join(bucketed_df, split_masks, ["bucket"], "inner"))
        )


def _build_band_masks(varying_bits: int, parts: int) -> list[int]:
    """Assign the varying bits round-robin to ``parts`` masks and add the constant bits to each."""
    bit_values = [1 << i for i in range(63)] + [-(1 << 63)]
    varying_bit_values = [bit for bit in bit_values if varying_bits & bit]
    return [
        sum(varying_bit_values[band::parts]) | ~varying_bits for band in range(parts)
    ]


def _split_buckets(rows: DataFrame) -> DataFrame:
    parent_cols = ["bucket"] if "bucket" in rows.columns else []
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return rows.withColumn("mask", explode("masks")).select(
        xxhash64(*parent_cols, "mask", masked_bits).alias("bucket"), "fingerprint"
    )


def _search_buckets(
    limit: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", _ROWS_PER_TABLE):
        fingerprints, nodes = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        labels = np.arange(len(fingerprints))
        for pairs in _find_near_pairs(
            fingerprints.view(np.uint64), nodes, batch["bucket"].to_numpy(), limit
        ):
            labels = merge_labels(labels, *pairs)
        is_non_root = labels != np.arange(len(fingerprints))
        yield pa.record_batch(
            {
                "high": fingerprints[is_non_root],
                "low": fingerprints[labels[is_non_root]],
            }
        )


def _find_near_pairs(
    fingerprints: np.ndarray, nodes: np.ndarray, buckets: np.ndarray, limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of ``nodes`` that share a bucket and are within Hamming distance ``limit``.

    Each yielded batch has fewer pairs than there are input rows.
    """
    pivot_distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS], 1
    ).view(np.int8)
    # Pack eight distances into each 64-bit word so that a single lookup fetches all eight.
    packed_distances = np.ascontiguousarray(pivot_distances.view(np.uint64).T)
    # Sort by bucket and distance to the first pivot, then compare only rows with nearby sort keys.
    sort_keys = (
        np.unique(buckets, return_inverse=True)[1] * 256 + pivot_distances[nodes, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = np.append(sort_keys[order], sort_keys.max() + 256)
    nodes = nodes[order]
    rows, offset = np.arange(len(nodes)), 1
    while len(rows := rows[sort_keys[offset:][rows] - sort_keys[rows] <= limit]):
        left, right = nodes[rows], nodes[offset:][rows]
        for distances in packed_distances:
            differences = distances[left].view(np.int8) - distances[right].view(np.int8)
            is_candidate = (np.abs(differences) > limit).view(np.uint64) == 0
            left = left[is_candidate]
            right = right[is_candidate]
        is_match = np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= limit
        yield left[is_match], right[is_match]
        offset += 1
