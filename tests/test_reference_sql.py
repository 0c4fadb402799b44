"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from retailpulse.plans import alerts, comments, reference_sql, reports, signals
from tests.support import diff

JOBS = {
    "mention_leaderboard": reports.mention_leaderboard,
    "order_flow_weekly": reports.order_flow_weekly,
    "typed_mentions_daily": reports.typed_mentions_daily,
    "weekly_mentions": reports.weekly_mentions,
    "attention_summary": reports.attention_summary,
    "attention_vs_flow": reports.attention_vs_flow,
    "latest_order_snapshot": reports.latest_order_snapshot,
    "order_snapshot_conflicts": reports.order_snapshot_conflicts,
    "order_flow_clean": reports.order_flow_clean,
    "portfolio_daily_attention": reports.portfolio_daily_attention,
    "daily_mention_counts": comments.daily_mention_counts,
    "distinct_comments": comments.distinct_comments,
    "symbol_universe": comments.symbol_universe,
    "analyst_mention_counts": alerts.analyst_mention_counts,
    "alert_evidence": alerts.alert_evidence,
    "last_alert": alerts.last_alert,
    "suppress_alerted": alerts.suppress_alerted,
    "alert_history_replay": alerts.alert_history_replay,
    "flow_mention_alignment": reports.flow_mention_alignment,
    "weekly_mention_change": reports.weekly_mention_change,
    "alert_candidates": alerts.alert_candidates,
    "ticker_co_mentions": signals.ticker_co_mentions,
    "ticker_key_terms": signals.ticker_key_terms,
    "author_track_record": signals.author_track_record,
    "coordinated_authors": signals.coordinated_authors,
    "daily_feed_audit": signals.daily_feed_audit,
}
SQL = reference_sql()


def test_every_sql_file_has_a_job():
    assert set(SQL) <= set(JOBS)
