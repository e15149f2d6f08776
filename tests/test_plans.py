"""Physical plans: broadcast semi-join for the watched set, pushed-down time
filters, pruned columns, and no Python in batch reports."""

import pytest

from tagpulse.plans import archive_reports, learned, live
from tagpulse.plans.catalog import reports

STREAMED = {name for name in reports() if getattr(live, name, None) is reports()[name]}
MODEL = {"learned_sentiment"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_watched_set_is_a_broadcast_semi_join_after_partial_aggregation(spark, data_dir):
    plan = plan_of(archive_reports.engagement_totals(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "partial_count" in plan
    scan = plan[plan.index("FileScan parquet"):]
    assert "text" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_interval_filters_reach_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = plan_of(archive_reports.interval_engagement(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "created_at" in pushed and "day_of_month" in pushed


@pytest.mark.parametrize("name", sorted(set(reports()) - STREAMED - MODEL))
def test_batch_reports_run_without_python(spark, data_dir, name):
    plan = plan_of(reports()[name](spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan, name


def test_model_training_set_is_scored_in_the_jvm(spark, data_dir):
    plan = plan_of(learned.labelled_tweets(spark.read.parquet(f"{data_dir}/sf0.001/tweet_archive.parquet")))
    assert "Python" not in plan
