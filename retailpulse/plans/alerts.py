"""The daily alert job and its steps, over the stored tables under `root`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.functions.times import folder_stamp, midnight, parse_day
from retailpulse.operators import alerts as A
from retailpulse.session import cut_lineage
from retailpulse.sources.sinks import append_table, overwrite_partitions
from retailpulse.sources.tables import read_path, read_table

DAY = A.DEFAULT_DAY


def analyst_mention_counts(spark: SparkSession, root: str, day=DAY) -> DataFrame:
    """Distinct comments per analyst, position and covered ticker on one day."""
    return A.analyst_mention_counts(read_table(spark, root, "mentions"),
                                    read_table(spark, root, "portfolio"), day)


def alert_candidates(spark: SparkSession, root: str, day=DAY, threshold: int = A.ALERT_THRESHOLD) -> DataFrame:
    """Holdings that reach the alert threshold today, before suppression."""
    return A.alert_candidates(read_table(spark, root, "mentions"),
                              read_table(spark, root, "portfolio"), day, threshold)


def last_alert(spark: SparkSession, root: str, day=DAY) -> DataFrame:
    """Latest alert time and count per analyst and ticker in the ledger on one day."""
    return A.last_alert(read_table(spark, root, "alert_ledger"), day)


def suppress_alerted(spark: SparkSession, root: str, day=DAY) -> DataFrame:
    """Candidates not yet alerted today, one per analyst and ticker."""
    return A.suppress_alerted(read_table(spark, root, "mentions"), read_table(spark, root, "portfolio"),
                              read_table(spark, root, "alert_ledger"), day)


def alert_evidence(spark: SparkSession, root: str, day=DAY, k: int = A.EVIDENCE_ROWS) -> DataFrame:
    """The k strongest comments per ticker on one day."""
    return A.alert_evidence(read_table(spark, root, "mentions"), day, k)


def alert_routes(spark: SparkSession, root: str, day=DAY, cc: str = A.DEFAULT_CC) -> DataFrame:
    """Routing of today's alerts: first name and recipients plus the copy address."""
    return A.alert_routes(suppress_alerted(spark, root, day), read_table(spark, root, "analysts"), cc)


def alert_ledger_append(spark: SparkSession, root: str, day=DAY, as_of=None) -> DataFrame:
    """The ledger after today's run: existing rows plus the new alerts."""
    return A.alert_ledger_after(read_table(spark, root, "mentions"), read_table(spark, root, "portfolio"),
                                read_table(spark, root, "alert_ledger"), day, as_of)


def alert_history_replay(spark: SparkSession, root: str, start="2020-09-01", end="2021-02-28") -> DataFrame:
    """Which alerts the daily job would have fired on each day of the span."""
    return A.alert_history_replay(read_table(spark, root, "mentions"), read_table(spark, root, "portfolio"),
                                  read_table(spark, root, "alert_ledger"), start, end)


def alert_messages(spark: SparkSession, root: str, day=DAY) -> DataFrame:
    """Subject and HTML body for each of today's alerts."""
    alerts = suppress_alerted(spark, root, day)
    return A.alert_messages(alerts, read_table(spark, root, "mentions"),
                            read_table(spark, root, "analysts"), day)


def mention_alerts(spark: SparkSession, root: str, day=DAY, as_of=None) -> DataFrame:
    """Today's outbox rows (routing, subject, evidence body), not yet recorded."""
    return A.mention_alerts(read_table(spark, root, "mentions"), read_table(spark, root, "portfolio"),
                            read_table(spark, root, "alert_ledger"), read_table(spark, root, "analysts"),
                            day, as_of)


def record_sent_alerts(spark: SparkSession, outbox_path: str, ledger_path: str, day=DAY) -> None:
    """Record a day's outbox rows in the ledger, unless it holds them already."""
    try:
        sent = spark.read.parquet(outbox_path)
    except Exception as e:  # nothing was ever sent
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return
    sent = sent.where(F.col("alert_day") == F.lit(parse_day(day)))
    new = cut_lineage(A.unrecorded_alerts(sent, read_path(spark, ledger_path, "alert_ledger")))
    if not new.isEmpty():
        append_table(new, ledger_path)


def run_alert_job(spark: SparkSession, mentions_path: str, portfolio_path: str, ledger_path: str,
                  analysts_path: str, outbox_path: str, day=DAY, as_of=None) -> DataFrame:
    """One alert pass: write today's outbox rows, then record them in the ledger.

    The outbox is partitioned by (alert_day, run).  Every run first records what the
    day's outbox holds and the ledger lacks, so alerts of a run that ended between its
    two writes are not sent again, neither by its retry nor by a later run.
    """
    record_sent_alerts(spark, outbox_path, ledger_path, day)
    as_of = as_of or f"{parse_day(day)} 23:59:59"
    out = A.mention_alerts(read_path(spark, mentions_path, "mentions"),
                           read_path(spark, portfolio_path, "portfolio"),
                           read_path(spark, ledger_path, "alert_ledger"),
                           read_path(spark, analysts_path, "analysts"), day, as_of)
    if out.limit(1).count() == 0:
        return out
    run = folder_stamp(as_of)
    tagged = (out.withColumn("alert_day", out["alert_datetime"].cast("date"))
                 .withColumn("run", F.lit(run)))
    overwrite_partitions(tagged, outbox_path, ["alert_day", "run"])
    record_sent_alerts(spark, outbox_path, ledger_path, day)
    return (spark.read.parquet(outbox_path)
            .where((F.col("alert_day") == F.lit(parse_day(day))) & (F.col("run") == run))
            .drop("alert_day", "run"))


def run_ledger_append(spark: SparkSession, mentions_path: str, portfolio_path: str, ledger_path: str,
                      day=DAY, as_of=None) -> DataFrame:
    """Record today's new alerts in the ledger without rendering messages.

    The rows are checkpointed (reliably, under the shared checkpoint folder)
    before the ledger they were computed from is appended to; a second run for
    the same day finds them and appends nothing.
    """
    as_of = as_of or f"{parse_day(day)} 23:59:59"
    new = A.ledger_rows(A.suppress_alerted(read_path(spark, mentions_path, "mentions"),
                                           read_path(spark, portfolio_path, "portfolio"),
                                           read_path(spark, ledger_path, "alert_ledger"), day), as_of)
    new = cut_lineage(new)
    append_table(new, ledger_path)
    return new


def run_alert_catch_up(spark: SparkSession, mentions_path: str, portfolio_path: str, ledger_path: str,
                       first_day=None, last_day=None, threshold: int = A.ALERT_THRESHOLD) -> DataFrame:
    """Record what the daily alert job finds on every day of a span, in one pass.

    By default the span is that of the mentions.  Alerts that the ledger holds for their
    day, from a stream or an earlier run, are not recorded again; what comments that
    arrived late bring over the threshold is.  Each alert carries the date of its comments.
    """
    mentions = read_path(spark, mentions_path, "mentions")
    span = mentions.agg(F.min("created_utc").alias("first"), F.max("created_utc").alias("last")).first()
    if span["first"] is None:
        return read_path(spark, ledger_path, "alert_ledger").limit(0)
    due = A.alert_history_replay(mentions, read_path(spark, portfolio_path, "portfolio"),
                                 read_path(spark, ledger_path, "alert_ledger"), first_day or span["first"], last_day or span["last"], threshold)
    new = cut_lineage(due.select(midnight("day").alias("alert_datetime"), "analyst", "position", "ticker",
                                 F.col("ticker_count").cast("long").alias("comment_num")))
    if not new.isEmpty():
        append_table(new, ledger_path)
    return new
