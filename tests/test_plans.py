"""Physical plan properties: broadcasts, pushed filters, partial top-k, no Python in plans."""

import pytest

from retailpulse.plans import alerts, comments, reports
from tests.support import data_root

ROOT = "sf0.01"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_reports_broadcast_dimensions_and_push_dates(spark):
    p = formatted(reports.mention_leaderboard(spark, data_root(ROOT)))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "GreaterThanOrEqual(stock_match_date,2021-02-15)" in p
    p = formatted(reports.order_flow_weekly(spark, data_root(ROOT)))
    assert "GreaterThanOrEqual(process_datetime,2021-02-15T00:00)" in p
    p = formatted(reports.portfolio_attention(spark, data_root(ROOT)))
    assert "WindowGroupLimit" in p and "In(Position, [LONG,PASS,PIPELINE,SHORT])" in p


def test_alerts_prune_to_one_day_and_limit_before_shuffle(spark):
    p = formatted(alerts.alert_evidence(spark, data_root(ROOT)))
    assert "GreaterThanOrEqual(created_utc,2021-02-26T00:00)" in p and "LessThan(created_utc,2021-02-27T00:00)" in p
    assert p.count("WindowGroupLimit") >= 2
    p = formatted(alerts.suppress_alerted(spark, data_root(ROOT)))
    assert "BroadcastHashJoin" in p


@pytest.mark.parametrize("fn", [comments.comment_mentions, comments.action_counts, comments.daily_mentions_build,
                                 reports.attention_vs_flow,
                                alerts.mention_alerts, comments.mention_sentiment_score])
def test_no_python_in_plan(spark, fn):
    p = formatted(fn(spark, data_root(ROOT)))
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def test_caller_tagger_runs_per_partition(spark):
    p = formatted(comments.custom_tagger_mentions(spark, data_root(ROOT)))
    assert "MapInPandas" in p


def test_extraction_tokenizes_once(spark):
    p = formatted(comments.daily_mentions_build(spark, data_root(ROOT)))
    assert p.count("Generate (") == 1


def test_day_partitioned_tables_are_pruned(spark, work_dir):
    from retailpulse.operators import alerts as A
    from retailpulse.operators import trends as TR
    from retailpulse.plans.comments import run_comment_mentions, run_daily_mentions_build
    from retailpulse.sources.tables import read_path
    root = data_root(ROOT)
    m_out, c_out, d_out = (f"{work_dir}/pruned/{x}" for x in ("mentions", "counts", "daily"))
    run_comment_mentions(spark, f"{root}/raw_comments.parquet", f"{root}/symbols.parquet", m_out, c_out)
    run_daily_mentions_build(spark, f"{root}/raw_comments.parquet", f"{root}/symbols.parquet", d_out)
    ev = A.alert_evidence(read_path(spark, m_out, "mentions"), "2021-02-26")
    assert "PartitionFilters: [isnotnull(day" in formatted(ev) and "(day#" in formatted(ev)
    wk = TR.weekly_mention_change(read_path(spark, d_out, "mentions_daily"), "2021-03-01 00:00:00")
    p = formatted(wk)
    assert "PartitionFilters: [isnotnull(day" in p
    assert wk.count() == TR.weekly_mention_change(read_path(spark, d_out, "mentions_daily").drop("day"),
                                                  "2021-03-01 00:00:00").count()
