import random
import re
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import patch

import xxhash

from lapsewatch.llm import simhash
from lapsewatch.llm.components import connected_components
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tests.support import table, values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in set_bits)


def cluster_brute_force(
    fingerprints: set[int], max_distance: int
) -> dict[int, set[int]]:
    clusters = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return clusters


def test_sample_and_edge_case_rows_match_brute_force(spark, small_data):
    rows = (
        read_stored_rows(small_data, "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    clusters = cluster_brute_force({fp for _, fp in fingerprints}, 4)

    def get_min_doc_id(members: set[int]) -> int | None:
        return min(
            {doc_id for doc_id, fp in fingerprints if fp in members} - {None},
            default=None,
        )

    actual = simhash.near_duplicate_classes(create_documents_df(spark, rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, cluster_id) for doc_id, fp, cluster_id in actual
    ) == Counter(
        (doc_id, fp, get_min_doc_id(clusters[fp])) for doc_id, fp in fingerprints
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bits = [1 << bit for bit in range(64)]
    flip_masks = (sum(rng.sample(bits, rng.randint(2, 5))) for _ in range(900))
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    clusters = cluster_brute_force(fingerprints, 4)
    with patch.object(simhash, "BUCKET_CAPACITY", 48), patch.object(
        simhash, "_ROWS_PER_TABLE", 70
    ):
        edges = simhash.find_near_duplicate_edges(
            table(spark, "fingerprint long", [(fp,) for fp in fingerprints])
        )
        actual = values(connected_components(edges))
    assert actual == sorted(
        (fp, min(members)) for fp, members in clusters.items() if fp > min(members)
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)]
    edges += [(500, spoke) for spoke in range(100, 130)]
    actual = values(connected_components(table(spark, "high long, low long", edges)))
    assert actual == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in [*range(101, 130), 500]
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, as_if_large):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (None, text),
        (5, text.upper()),
        (9, f"{text} more"),
        (3, other_text),
        (3, other_text),
    ]
    docs = create_documents_df(spark, [*rows, (11, None), (12, "")])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [(3,), (5,), (11,)]


def test_empty_table(spark):
    assert simhash.near_duplicate_classes(create_documents_df(spark, [])).count() == 0
