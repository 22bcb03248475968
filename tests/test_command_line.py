from datetime import date, datetime

import pyarrow.parquet as pq

from lapsewatch.cli import JOBS, build_parser, main
from lapsewatch.plans.maintenance import RfmStore
from lapsewatch.queries import maintenance_sql, trends_sql
from lapsewatch.queries.common import FEEDS_END
from tests.support import assert_tables_equal, run_sql


def test_jobs_are_documented_and_listed_in_help():
    assert all(job.__doc__ for job in JOBS)
    assert "run-end-to-end" in build_parser().format_help()


def test_arguments_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    args = parse("store-customer-features in out 2025-07-01 --churn-days 90".split())
    assert (args.as_of, args.churn_days) == (datetime(2025, 7, 1), 90)
    assert parse("backfill-snapshots in out 2025-06-01".split()).dates == [
        date(2025, 6, 1)
    ]


def test_query_command_writes_result_to_parquet(spark, odd_data, tmp_path):
    assert (
        main(
            [
                "query",
                "trends.cohort_retention",
                odd_data,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    expected = run_sql(trends_sql.COHORT_RETENTION, odd_data)
    assert_tables_equal(pq.read_table(tmp_path / "out"), expected)


def test_incremental_apply_feeds_matches_single_run(spark, odd_data, tmp_path):
    for as_of in ("2025-07-02", FEEDS_END.isoformat()):
        assert main(["apply-feeds", odd_data, str(tmp_path), as_of]) == 0
    totals_df = RfmStore(spark, f"{tmp_path}/totals").read(FEEDS_END)
    assert_tables_equal(
        totals_df.toArrow(), run_sql(maintenance_sql.INCREMENTAL_RFM_MERGE, odd_data)
    )
