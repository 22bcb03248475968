import pytest
from pyspark.sql.functions import col

from lapsewatch.llm.sketches import (
    Sketcher,
    containment,
    from_hex,
    jaccard_similarity,
    to_hex,
)
from tests.llm.support import create_documents_df, make_edge_case_rows, generate_text
from tests.support import table, values


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1) if words else 0)
    }


def compare_pairs(spark, sketcher: Sketcher, pairs: list[tuple]) -> list[tuple]:
    texts_df = table(spark, "a string, b string", pairs)
    sketches_df = texts_df.select(*(sketcher.sketch(name).alias(name) for name in "ab"))
    left, right = col("a"), col("b")
    scores = sketches_df.select(
        containment(left, right), jaccard_similarity(left, right)
    ).collect()
    return list(map(tuple, scores))


def test_sketch_keeps_only_hashes_below_threshold(spark):
    full_sketcher = Sketcher(scale=1)
    scaled_sketcher = Sketcher()
    sketches_df = create_documents_df(spark, make_edge_case_rows()).select(
        "text", full_sketcher.sketch(), scaled_sketcher.sketch()
    )
    for text, all_hashes, sampled_hashes in sketches_df.collect():
        assert len(all_hashes) == len(shingles(text))
        assert sampled_hashes == (
            [h for h in all_hashes if h < 2**60] or all_hashes[:1]
        )


def test_containment_is_accurate_for_texts_of_very_different_lengths(spark):
    shared_text = generate_text(1, 1200)
    unique_text = generate_text(2, 800)
    short_text = f"{shared_text} {unique_text}"
    long_text = f"{generate_text(3, 90_000)} {shared_text} {generate_text(4, 90_000)}"
    expected = len(shingles(short_text) & shingles(long_text)) / len(
        shingles(short_text)
    )
    assert compare_pairs(spark, Sketcher(scale=1), [(short_text, long_text)])[0][
        0
    ] == pytest.approx(expected)
    (partial_containment, jaccard), (full_containment, _) = compare_pairs(
        spark, Sketcher(), [(short_text, long_text), (shared_text, long_text)]
    )
    assert partial_containment == pytest.approx(expected, abs=0.08)
    assert jaccard < 0.02 and full_containment == 1


def test_short_blank_and_null_texts(spark):
    pairs = [
        ("One  two", "one two"),
        ("one two", "two one"),
        (None, " "),
        ("", "a"),
        ("a", None),
    ]
    assert compare_pairs(spark, Sketcher(), pairs) == [
        (1, 1),
        (0, 0),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_merged_sketches_match_full_text_sketch(spark):
    words = generate_text(5, 4000).split()
    sketcher = Sketcher()
    parts = [
        " ".join(chunk) for chunk in (words[:2004], words[2000:], words[7:12], words)
    ]
    texts_df = table(spark, "a string, b string, c string, whole string", [parts])
    sketches_df = texts_df.select(
        *(sketcher.sketch(name).alias(name) for name in texts_df.columns)
    )
    full_sketch = col("whole")
    merged, round_tripped, estimated_count, expected = sketches_df.select(
        sketcher.merge(*map(col, "abc")),
        from_hex(to_hex(full_sketch)),
        sketcher.shingle_count(full_sketch),
        full_sketch,
    ).first()
    assert merged == round_tripped == expected
    assert estimated_count == pytest.approx(4000, rel=0.15)
    parts_df = create_documents_df(spark, [(1, part) for part in parts[:3]]).withColumn(
        "s", sketcher.sketch()
    )
    grouped_df = sketcher.merge_groups(parts_df, col("s"), ["doc_id"])
    assert values(grouped_df, "hash") == [(h,) for h in expected]


def test_empty_table(spark):
    assert create_documents_df(spark, []).select(Sketcher().sketch()).collect() == []
