import random

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode

from lapsewatch.llm.mixing import MixConfig, assign_cyclic_weights, mix, plan_mix
from tests.llm.support import create_documents_df, make_edge_case_rows
from tests.support import table, values

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = create_documents_df(
        spark, [(1, "", None, source) for source in ("b", None, "é", "B", "", "b")]
    )
    expected = [(None, 2), ("", 5), ("B", 2), ("b", 1), ("é", 5)]
    assert values(assign_cyclic_weights(docs, (5, 2, 1))) == expected


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"tiny": 10, "small": 70, "large": 220, "blank": 0, "unwanted": 0}
    docs = create_documents_df(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    weights = table(
        spark, WEIGHTS_SCHEMA, [("tiny", 5), ("small", 2), ("large", 1), ("blank", 5)]
    )
    expected = [
        ("blank", 0),
        ("large", 290),
        ("small", 140),
        ("tiny", 20),
        ("unwanted", 0),
    ]
    assert values(plan_mix(docs, weights), "source", "target") == expected


def test_sampling_rates_meet_targets_with_bounded_rounding_error(spark, as_if_large):
    rng = random.Random(1)
    sources = ["hot", "hot", "hot", "mid", "mid", None]
    sizes = [1 + int(rng.lognormvariate(3, 1)) for _ in range(1800)]
    docs = create_documents_df(
        spark, [(i, "", None, sources[i % 6], n) for i, n in enumerate(sizes)]
    )
    weights = table(spark, WEIGHTS_SCHEMA, [("hot", 1), ("mid", 3), (None, 2)])
    plan = plan_mix(
        docs, weights, MixConfig(budget=1.2, max_copies=3), col("n_chars")
    ).toPandas()
    for source, rows in plan.groupby(plan.source.fillna("none")):
        target = {"hot": 1, "mid": 3, "none": 2}[source] / 6 * 1.2 * sum(sizes)
        assert rows.target.tolist() == pytest.approx([target] * len(rows))
        assert (rows.rate * rows["size"]).sum() == pytest.approx(target, rel=2e-4)
        assert (
            abs((rows.copies * rows["size"]).sum() - target) <= rows["size"].max() / 2
        )
        assert ((rows.copies - rows.rate).abs() < 1).all()
        short_docs = rows[rows["size"] < 100]
        logit_slopes = (
            np.log(short_docs.rate / (3 - short_docs.rate)) / short_docs["size"]
        )
        assert logit_slopes.min() == pytest.approx(logit_slopes.max())


def test_edge_case_rows_are_replicated_as_planned_regardless_of_partitioning(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights)
    assert plan.count() == docs.count()
    assert set(values(plan.where("size = 0"), "copies")) == {(0,)}
    mixed_df = mix(docs.repartition(5), weights)
    assert mixed_df.columns == [*docs.columns, "copy"]
    expected_df = plan.select("doc_id", explode(array_repeat("text", col("copies"))))
    assert values(mixed_df, "doc_id", "text") == values(expected_df)


def test_empty_table(spark):
    docs = create_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).count() == 0
