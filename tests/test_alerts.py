"""Hand-built alert cases (analysts, comments and addresses are made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from retailpulse.operators import alerts as A
from retailpulse.plans.alerts import run_alert_job
from retailpulse.schemas import ALERT_LEDGER, ANALYSTS, MENTIONS, PORTFOLIO

DAY = "2021-02-26"


def mention(cid, ticker, hour=10, ups=1, author="a"):
    t = dt.datetime(2021, 2, 26, hour, 0, 0)
    return ("t1_" + cid, f"body <b>{cid}</b>", None, author, cid, 1, 0, 1, t, "https://www.example.com/x", "title",
            None, None, None, ups, 0, None, "comment", ticker)


def frames(spark, mentions, portfolio, ledger=(), analysts=(("AN1", "Avery", "avery@example.com"),)):
    return (spark.createDataFrame(list(mentions), MENTIONS), spark.createDataFrame(list(portfolio), PORTFOLIO),
            spark.createDataFrame(list(ledger), ALERT_LEDGER), spark.createDataFrame(list(analysts), ANALYSTS))


def test_threshold_counts_distinct_comments(spark):
    ms = [mention("c1", "GME"), mention("c1", "GME"), mention("c2", "GME"), mention("c3", "GME"), mention("c4", "GME")]
    m, p, l, a = frames(spark, ms, [("GME", "AN1", "LONG")])
    assert A.alert_candidates(m, p, DAY).count() == 0
    m, p, l, a = frames(spark, ms + [mention("c5", "GME")], [("GME", "AN1", "LONG")])
    assert [tuple(r) for r in A.alert_candidates(m, p, DAY).collect()] == [("AN1", "LONG", "GME", 5)]


def test_lowest_position_ledger_and_stop_list(spark):
    ms = [mention(f"c{i}", t) for i in range(6) for t in ("GME", "TV", "AMC")]
    port = [("GME", "AN1", "SHORT"), ("GME ", "AN1", "LONG"), ("GME", "AN1", None), ("TV", "AN1", "LONG"),
            ("AMC", "AN9", "PASS"), ("AMC", "AN1", "LONG")]
    ledger = [(dt.datetime(2021, 2, 26, 8), "AN1", "LONG", "AMC", 5), (dt.datetime(2021, 2, 25, 8), "AN9", "PASS", "AMC", 5)]
    m, p, l, a = frames(spark, ms, port, ledger)
    got = sorted(tuple(r) for r in A.suppress_alerted(m, p, l, DAY).collect())
    assert got == [("AN1", "LONG", "GME", 6), ("AN9", "PASS", "AMC", 6)]
    routes = {r.analyst: r.recipients for r in A.alert_routes(A.suppress_alerted(m, p, l, DAY), a).collect()}
    assert routes == {"AN1": ["avery@example.com", "desk@example.com"], "AN9": ["desk@example.com"]}


def test_evidence_order_and_escaping(spark):
    ms = [mention("c1", "GME", 9, ups=None), mention("c2", "GME", 10, ups=5), mention("c3", "GME", 11, ups=5)]
    m, p, l, a = frames(spark, ms, [])
    ev = A.alert_evidence(m, DAY).orderBy("rank").collect()
    assert [r.comment_body for r in ev] == ["body <b>c3</b>", "body <b>c2</b>", "body <b>c1</b>"]
    ms += [mention(f"d{i}", "GME") for i in range(3)]
    m, p, l, a = frames(spark, ms, [("GME", "AN1", "LONG")])
    out = A.mention_alerts(m, p, l, a, DAY).collect()
    assert len(out) == 1 and out[0].recipients == ["avery@example.com"]
    assert "&lt;b&gt;c3&lt;/b&gt;" in out[0].body_html and "<b>c3" not in out[0].body_html
    assert out[0].alert_datetime == dt.datetime(2021, 2, 26, 23, 59, 59)


def test_alert_job_second_run_emits_nothing(spark, work_dir):
    ms = [mention(f"c{i}", "GME") for i in range(5)]
    m, p, l, a = frames(spark, ms, [("GME", "AN1", "LONG"), ("GME", "AN2", "SHORT")],
                        analysts=[("AN1", "Avery", "avery@example.com")])
    base = os.path.join(work_dir, "alerts")
    paths = {}
    for name, df in (("mentions", m), ("portfolio", p), ("ledger", l), ("analysts", a)):
        paths[name] = os.path.join(base, name)
        df.write.mode("overwrite").parquet(paths[name])
    outbox = os.path.join(base, "outbox")
    first = run_alert_job(spark, paths["mentions"], paths["portfolio"], paths["ledger"], paths["analysts"], outbox, DAY)
    assert sorted((r.analyst, r.ticker) for r in first.collect()) == [("AN1", "GME"), ("AN2", "GME")]
    second = run_alert_job(spark, paths["mentions"], paths["portfolio"], paths["ledger"], paths["analysts"], outbox, DAY)
    assert second.count() == 0
    assert spark.read.parquet(paths["ledger"]).count() == 2
    assert spark.read.parquet(outbox).count() == 2
    unrouted = spark.read.parquet(outbox).where(F.col("analyst") == "AN2").first()
    assert unrouted.recipients == []


def test_alerts_of_a_run_that_ended_early_are_not_sent_again(spark, work_dir, monkeypatch):
    m, p, l, a = frames(spark, [mention(f"c{i}", "GME") for i in range(5)], [("GME", "AN1", "LONG")])
    base = os.path.join(work_dir, "early")
    paths = [os.path.join(base, name) for name in ("mentions", "portfolio", "ledger", "analysts", "outbox")]
    for df, path in zip((m, p, l, a), paths):
        df.write.parquet(path)

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as broken:
        broken.setattr("retailpulse.plans.alerts.append_table", stop)
        with pytest.raises(RuntimeError):
            run_alert_job(spark, *paths, DAY, f"{DAY} 12:00:00")
    assert spark.read.parquet(paths[4]).count() == 1
    assert run_alert_job(spark, *paths, DAY, f"{DAY} 13:00:00").count() == 0
    assert spark.read.parquet(paths[4]).count() == 1
    assert [r.comment_num for r in spark.read.parquet(paths[2]).collect()] == [5]


def test_replay_matches_daily_runs(spark):
    from tests.support import data_root
    from retailpulse.sources.tables import read_table
    root = data_root("sf0.01")
    m, p, l = (read_table(spark, root, "mentions"), read_table(spark, root, "portfolio"),
               read_table(spark, root, "alert_ledger"))
    replay = A.alert_history_replay(m, p, l, "2021-02-01", "2021-02-28", threshold=2)
    for day in ["2021-02-03", "2021-02-17", "2021-02-26"]:
        single = A.suppress_alerted(m, p, l, day, threshold=2)
        r = replay.where(F.col("day") == F.lit(day).cast("date")).drop("day")
        assert sorted(map(tuple, single.collect())) == sorted(map(tuple, r.collect()))


def test_ledger_append_twice_is_the_same_ledger(spark, work_dir):
    from retailpulse.plans.alerts import run_ledger_append
    ms = [mention(f"c{i}", "AMC") for i in range(6)]
    m, p, l, a = frames(spark, ms, [("AMC", "AN1", "PASS"), ("AMC", "AN1", "LONG")],
                        ledger=[(dt.datetime(2021, 2, 25, 8), "AN1", "LONG", "AMC", 5)])
    base = os.path.join(work_dir, "ledger_twice")
    paths = {}
    for name, df in (("mentions", m), ("portfolio", p), ("ledger", l)):
        paths[name] = os.path.join(base, name)
        df.write.mode("overwrite").parquet(paths[name])
    first = run_ledger_append(spark, paths["mentions"], paths["portfolio"], paths["ledger"], DAY)
    assert [(r.analyst, r.position, r.ticker, r.comment_num) for r in first.collect()] == [("AN1", "LONG", "AMC", 6)]
    before = sorted(map(tuple, spark.read.parquet(paths["ledger"]).collect()))
    assert run_ledger_append(spark, paths["mentions"], paths["portfolio"], paths["ledger"], DAY).count() == 0
    assert sorted(map(tuple, spark.read.parquet(paths["ledger"]).collect())) == before
    assert len(before) == 2


def test_message_body_lists_evidence_in_rank_order(spark):
    ms = [mention("c1", "GME", 9, ups=None), mention("c2", "GME", 10, ups=5), mention("c3", "GME", 11, ups=5),
          mention("c4", "GME", 12, ups=1), mention("c5", "GME", 13, ups=2)]
    m, p, l, a = frames(spark, ms, [("GME", "AN1", "LONG")])
    body = A.mention_alerts(m, p, l, a, DAY).first().body_html
    order = [body.index(f"c{i}&lt;") for i in (3, 2, 5, 4, 1)]
    assert order == sorted(order)
    assert body.count("<tr>") == 6
