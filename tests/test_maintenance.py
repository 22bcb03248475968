"""Check that stored tables reach the same state when jobs are batched, interrupted or rerun."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from lapsewatch import workspace
from lapsewatch.plans.maintenance import CustomerStore, SnapshotStore
from lapsewatch.queries import maintenance_sql
from lapsewatch.queries.common import AS_OF
from lapsewatch.sources.tables import read_table, read_warehouse
from lapsewatch.sources.versioned import VersionedTable
from tests.support import assert_tables_equal, run_sql, stopping_at, table, values


@pytest.fixture
def warehouse(spark, odd_data):
    return read_warehouse(spark, odd_data)


def test_versioned_table_upserts_are_atomic_and_idempotent(spark, tmp_path):
    schema, expected = "key int, value int", {}

    def open_table():
        return VersionedTable(spark, str(tmp_path), schema, ["key"], compact_every=3)

    assert values(open_table().read()) == []
    for step, keys in enumerate([[1, 2, None], [2], [], [None, 3], [1]]):
        previous_state = dict(expected)
        updates = dict.fromkeys(keys, step)
        with stopping_at("_commits"):
            open_table().commit(table(spark, schema, [(9, 9)]), f"step-{step}")
        open_table().commit(table(spark, schema, list(updates.items())), f"step-{step}")
        open_table().commit(table(spark, schema, [(9, 9)]), f"step-{step}")
        expected |= updates
        assert values(open_table().read()) == values(
            table(spark, schema, list(expected.items()))
        )
        assert dict(values(open_table().read(before=f"step-{step}"))) == previous_state
    lookup_keys_df = table(spark, "key int", [(1,), (1,), (None,), (8,)])
    assert values(open_table().read_matching(lookup_keys_df)) == [(None, 3), (1, 4)]


@pytest.mark.parametrize("keys", [["key"], []], ids=["upserts", "appends"])
def test_files_read_per_batch_stay_bounded(spark, tmp_path, keys):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "key bigint", keys, compact_every=3
    )
    for batch in range(17):
        batch_df = spark.range(10 * batch, 10 * batch + 12, numPartitions=1).toDF("key")
        existing_df = versioned_table.read_near(batch_df)
        assert len(existing_df.inputFiles()) <= 1
        versioned_table.commit(batch_df.join(existing_df, "key", "left_anti"))
        assert len(versioned_table.read().inputFiles()) <= 5
    assert values(versioned_table.read()) == [(key,) for key in range(172)]
    assert versioned_table.read_commit("change-15").count() == 10
    boundary_df = versioned_table.read_near(
        table(spark, "key bigint", [(3,), (170,), (171,)])
    )
    assert (
        values(boundary_df, "key") == [(3,), (170,), (171,)]
        and len(boundary_df.inputFiles()) == 2
    )


def test_upsert_handles_out_of_order_and_duplicate_updates(
    spark, odd_data, warehouse, tmp_path
):
    feed_df = read_table(spark, odd_data, "customer_feed")
    store = CustomerStore(spark, str(tmp_path))
    store.start_from(warehouse.customers)
    with stopping_at("customers/_commits"):
        store.upsert(feed_df)
    for feed_ids in ("3, 5", "1, 6, 7", "2, 3, 4, 5, 7"):
        store.upsert(feed_df.filter(f"feed_id in ({feed_ids})"))
    expected = run_sql(maintenance_sql.CUSTOMER_FEED_UPSERT, odd_data)
    assert_tables_equal(store.read().toArrow(), expected)
    assert values(store.quarantine.read(), "feed_id") == [(7,)]


def test_write_churn_flags_is_idempotent_and_preserves_other_columns(
    spark, warehouse, tmp_path
):
    store = CustomerStore(spark, str(tmp_path))
    store.start_from(warehouse.customers)
    for _ in range(2):
        store.write_churn_flags(warehouse.purchases, AS_OF)
    other_columns = warehouse.customers.drop("is_churned").columns
    assert values(store.read(), *other_columns) == values(
        warehouse.customers, *other_columns
    )
    assert values(store.read().filter("is_churned = 0"), "customer_id") == [(1,), (4,)]
    assert store.table.read_commit(store.table.labels[-1]).isEmpty()


def test_backfill_resumes_and_rebuild_preserves_other_snapshots(
    spark, warehouse, tmp_path
):
    dates = [date(2020, 1, 1), date(2025, 3, 1), date(2025, 4, 1), date(2025, 5, 1)]
    store, reference_store = (
        SnapshotStore(spark, str(tmp_path / name)) for name in ("a", "b")
    )
    reference_store.backfill(warehouse, dates)
    with stopping_at("2025-04-01"):
        store.backfill(warehouse, dates)
    completed_files = set(tmp_path.glob("a/*2025-03-01/*"))
    store.backfill(warehouse, dates)
    store.rebuild(warehouse, dates[-1])
    assert values(store.read()) == values(reference_store.read()) != []
    assert set(tmp_path.glob("a/*2025-03-01/*")) == completed_files


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_path = workspace.create_scratch_folder(spark)
    with workspace.scratch_scope(spark):
        scoped_path = workspace.create_scratch_folder(spark)
    assert scoped_path.startswith(workspace.get_shared_folder(spark))
    assert Path(unscoped_path.removeprefix("file:")).exists()
    assert not Path(scoped_path.removeprefix("file:")).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
