"""Daily analyst alerts: candidates, suppression, evidence, routing and messages.

The whole alert pass is one set-based plan: no per-candidate queries and no
driver loop.  The day's mentions are reduced to distinct (ticker, comment)
pairs before anything else (map-side partial aggregation absorbs a hot ticker),
then joined to the size-checked, broadcast portfolio.  Suppression is an anti
join against the ledger, evidence a per-ticker top-k (row_number <= k, which
Spark turns into a partial group limit before the shuffle) and the HTML is
assembled with built-in array functions over at most k rows per alert.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.text import clean_key, cut, html_escape
from retailpulse.functions.times import ntz_lit, parse_day, parse_wall
from retailpulse.session import bounded_broadcast, cut_lineage

# Tickers that are also everyday words and never alert.
ALERT_STOP_SYMBOLS = ["TV", "RH"]
ALERT_THRESHOLD = 5
EVIDENCE_ROWS = 10
EVIDENCE_BODY_CHARS = 100
# Fixed copy recipient of every routed alert.
DEFAULT_CC = "desk@example.com"
DEFAULT_DAY = "2021-02-26"


def _day_bounds(day):
    d = parse_day(day)
    return ntz_lit(_dt.datetime(d.year, d.month, d.day)), ntz_lit(
        _dt.datetime(d.year, d.month, d.day) + _dt.timedelta(days=1))


def mentions_on_day(mentions: DataFrame, day, col: str = "created_utc") -> DataFrame:
    """Rows of one calendar day, as a half-open time range the Parquet scan can prune by.

    A table written partitioned by day is also pruned to that day's partition.
    """
    lo, hi = _day_bounds(day)
    out = mentions.where((F.col(col) >= lo) & (F.col(col) < hi))
    if "day" in mentions.columns:
        out = out.where(F.col("day") == F.lit(parse_day(day)))
    return out


def _holdings(portfolio: DataFrame) -> DataFrame:
    """Distinct (analyst, position, cleaned security) rows, broadcast behind a size check."""
    h = portfolio.select(F.col("Analyst").alias("analyst"), F.col("Position").alias("position"),
                         clean_key("SecurityID").alias("holding_key")).distinct()
    return bounded_broadcast(h)


def _counts_by_holding(pairs: DataFrame, portfolio: DataFrame, keys: list[str]) -> DataFrame:
    """pairs: distinct (keys..., ticker, comment_id); counts per (keys, analyst, position, ticker)."""
    h = _holdings(portfolio)
    j = pairs.join(h, pairs["ticker"] == h["holding_key"], "inner")
    return (j.groupBy(*keys, "analyst", "position", "ticker")
             .agg(F.count(F.lit(1)).alias("ticker_count")))


def analyst_mention_counts(mentions: DataFrame, portfolio: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """For one day: distinct comments per (analyst, position, covered ticker)."""
    pairs = mentions_on_day(mentions, day).select("ticker", "comment_id").distinct()
    return _counts_by_holding(pairs, portfolio, []).select("analyst", "position", "ticker",
                                                           "ticker_count")


def _qualify(counts: DataFrame, threshold: int, stop) -> DataFrame:
    return counts.where((F.col("ticker_count") >= threshold) & ~clean_key("ticker").isin(*stop))


def alert_candidates(mentions: DataFrame, portfolio: DataFrame, day=DEFAULT_DAY,
                     threshold: int = ALERT_THRESHOLD, stop=ALERT_STOP_SYMBOLS) -> DataFrame:
    """(analyst, position, ticker) triples reaching the threshold today, before suppression."""
    return _qualify(analyst_mention_counts(mentions, portfolio, day), threshold, stop)


def last_alert(ledger: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Latest alert time and largest comment count per (analyst, ticker) on one day."""
    return (mentions_on_day(ledger, day, "alert_datetime").groupBy("analyst", "ticker")
            .agg(F.max("alert_datetime").alias("last_alert_time"),
                 F.max("comment_num").alias("last_comment_num")))


def lowest_position(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per keys: the one with the lowest position text (null positions last)."""
    rest = [c for c in df.columns if c not in keys and c != "position"]
    pick = F.min(F.struct(F.col("position").isNull().alias("pn"), F.col("position").alias("position"),
                          *[F.col(c) for c in rest]))
    g = df.groupBy(*keys).agg(pick.alias("w"))
    return g.select(*keys, F.col("w.position").alias("position"), *[F.col(f"w.{c}").alias(c) for c in rest])


def suppress_alerted(mentions: DataFrame, portfolio: DataFrame, ledger: DataFrame,
                     day=DEFAULT_DAY, threshold: int = ALERT_THRESHOLD,
                     stop=ALERT_STOP_SYMBOLS) -> DataFrame:
    """Today's candidates not yet alerted today, one per (analyst, ticker), lowest position."""
    cands = alert_candidates(mentions, portfolio, day, threshold, stop)
    sent = last_alert(ledger, day).select("analyst", "ticker")
    fresh = cands.join(sent, ["analyst", "ticker"], "left_anti")
    return lowest_position(fresh, ["analyst", "ticker"]).select(
        "analyst", "position", "ticker", "ticker_count")


def alert_history_replay(mentions: DataFrame, portfolio: DataFrame, ledger: DataFrame,
                         start="2020-09-01", end="2021-02-28", threshold: int = ALERT_THRESHOLD,
                         stop=ALERT_STOP_SYMBOLS) -> DataFrame:
    """suppress_alerted for every day from start to end, in one pass keyed by day.

    Suppression only looks at the same day, so one grouped pass equals running
    the daily job once per day with the ledger updated after each run.
    """
    lo, _ = _day_bounds(start)
    _, hi = _day_bounds(end)
    m = mentions.where((F.col("created_utc") >= lo) & (F.col("created_utc") < hi))
    if "day" in mentions.columns:
        m = m.where(F.col("day").between(F.lit(parse_day(start)), F.lit(parse_day(end)))).drop("day")
    pairs = m.select(F.to_date("created_utc").alias("day"), "ticker", "comment_id").distinct()
    counts = _qualify(_counts_by_holding(pairs, portfolio, ["day"]), threshold, stop)
    sent = ledger.select(F.to_date("alert_datetime").alias("day"), "analyst", "ticker").distinct()
    fresh = counts.join(sent, ["day", "analyst", "ticker"], "left_anti")
    return lowest_position(fresh, ["day", "analyst", "ticker"]).select(
        "day", "analyst", "position", "ticker", "ticker_count")


def alert_evidence(mentions: DataFrame, day=DEFAULT_DAY, k: int = EVIDENCE_ROWS,
                   body_chars: int = EVIDENCE_BODY_CHARS) -> DataFrame:
    """Per ticker, the k strongest comments of one day (repeated rows included).

    Ranked by parent ups (desc, nulls last), time (desc), comment id, comment ups (desc).
    """
    m = mentions_on_day(mentions, day)
    w = Window.partitionBy("ticker").orderBy(
        F.col("submission_ups").desc_nulls_last(), F.col("created_utc").desc_nulls_last(),
        F.col("comment_id").asc_nulls_last(), F.col("comment_ups").desc_nulls_last())
    top = m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("ticker", F.col("rank").cast("int"), "created_utc", "comment_author",
                      cut("comment_body", body_chars).alias("comment_body"), "comment_ups",
                      "submission_ups", "submission_permalink")


def alert_routes(alerts: DataFrame, analysts: DataFrame, cc: str = DEFAULT_CC) -> DataFrame:
    """Each alert's analyst code with first name and recipients [email, cc] ([cc] when unrouted)."""
    a = bounded_broadcast(analysts.select(F.col("analyst").alias("r_analyst"), "first_name", "email"))
    j = alerts.join(a, alerts["analyst"] == a["r_analyst"], "left")
    recipients = F.when(F.col("email").isNotNull(), F.array(F.col("email"), F.lit(cc))) \
                  .otherwise(F.array(F.lit(cc)))
    return j.select("analyst", "ticker", "first_name", recipients.alias("recipients"))


def ledger_rows(alerts: DataFrame, as_of) -> DataFrame:
    """Alerts as ledger rows stamped with the run time."""
    return alerts.select(ntz_lit(parse_wall(as_of)).alias("alert_datetime"), "analyst", "position",
                         "ticker", F.col("ticker_count").cast("long").alias("comment_num"))


def unrecorded_alerts(sent: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows for those sent alerts whose day, analyst and ticker the ledger lacks."""
    known = ledger.select(F.to_date("alert_datetime").alias("k_day"), F.col("analyst").alias("k_analyst"),
                          F.col("ticker").alias("k_ticker"))
    same = ((F.to_date("alert_datetime") == F.col("k_day")) & F.col("analyst").eqNullSafe(F.col("k_analyst"))
            & F.col("ticker").eqNullSafe(F.col("k_ticker")))
    return sent.join(known, same, "left_anti").select(
        "alert_datetime", "analyst", "position", "ticker", F.col("ticker_count").cast("long").alias("comment_num"))


def alert_ledger_after(mentions: DataFrame, portfolio: DataFrame, ledger: DataFrame,
                       day=DEFAULT_DAY, as_of=None, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """The full ledger after a run: every existing row plus today's new alerts.

    Running again with the same parameters adds nothing, since today's rows then
    suppress every candidate.
    """
    as_of = as_of or f"{parse_day(day)} 23:59:59"
    new = ledger_rows(suppress_alerted(mentions, portfolio, ledger, day, threshold), as_of)
    return ledger.select("alert_datetime", "analyst", "position", "ticker", "comment_num").unionByName(new)


def _evidence_html(ev: DataFrame) -> DataFrame:
    """Per ticker: an escaped HTML table of its evidence rows, in rank order."""
    row = F.struct("rank", "created_utc", "comment_author", "comment_body", "comment_ups",
                   "submission_ups", "submission_permalink")
    g = ev.groupBy("ticker").agg(F.array_sort(F.collect_list(row)).alias("rows"))

    def tr(r):
        cells = [F.date_format(r["created_utc"], "yyyy-MM-dd HH:mm:ss"), r["comment_author"],
                 r["comment_body"], r["comment_ups"], r["submission_ups"], r["submission_permalink"]]
        return F.concat(F.lit("<tr>"), *[F.concat(F.lit("<td>"), html_escape(c), F.lit("</td>"))
                                         for c in cells], F.lit("</tr>"))
    head = ("<table><tr><th>time</th><th>author</th><th>comment</th><th>ups</th>"
            "<th>parent ups</th><th>link</th></tr>")
    table = F.concat(F.lit(head), F.array_join(F.transform("rows", tr), ""), F.lit("</table>"))
    return g.select("ticker", table.alias("evidence_html"))


def alert_messages(alerts: DataFrame, mentions: DataFrame, analysts: DataFrame, day=DEFAULT_DAY,
                   k: int = EVIDENCE_ROWS) -> DataFrame:
    """Subject and HTML body per alert: greeting, ticker, count and the evidence table."""
    ev = alert_evidence(mentions.join(alerts.select("ticker").distinct(), "ticker", "left_semi"), day, k)
    html = _evidence_html(ev)
    a = bounded_broadcast(analysts.select(F.col("analyst").alias("r_analyst"), "first_name", "email"))
    j = alerts.join(a, alerts["analyst"] == a["r_analyst"], "left").join(html, "ticker", "left")
    subject = F.format_string("Attention alert: %s discussed in %d comments today",
                              F.col("ticker"), F.col("ticker_count"))
    greeting = F.concat(F.lit("<p>Hi "), html_escape(F.coalesce(F.col("first_name"), F.col("analyst"))),
                        F.lit(",</p>"))
    body = F.concat(
        greeting,
        F.lit("<p>"), html_escape(F.col("ticker")), F.lit(" ("), html_escape(F.col("position")),
        F.lit(") was mentioned in "), F.col("ticker_count").cast("string"),
        F.lit(" distinct comments today. The strongest comments:</p>"),
        F.coalesce(F.col("evidence_html"), F.lit("<table></table>")))
    return j.select("analyst", "position", "ticker", "ticker_count", "first_name", "email",
                    subject.alias("subject"), body.alias("body_html"))


def mention_alerts(mentions: DataFrame, portfolio: DataFrame, ledger: DataFrame, analysts: DataFrame,
                   day=DEFAULT_DAY, as_of=None, threshold: int = ALERT_THRESHOLD,
                   k: int = EVIDENCE_ROWS) -> DataFrame:
    """Today's new alerts as outbox rows: routing, subject and an HTML evidence body.

    recipients is the analyst's address, or empty when the code has no route
    (the alert is kept).
    """
    as_of = as_of or f"{parse_day(day)} 23:59:59"
    # a few rows, used for the messages and to pick their evidence
    alerts = cut_lineage(suppress_alerted(mentions, portfolio, ledger, day, threshold))
    msgs = alert_messages(alerts, mentions, analysts, day, k)
    recipients = F.when(F.col("email").isNotNull(), F.array(F.col("email"))) \
                  .otherwise(F.array().cast("array<string>"))
    return msgs.select(ntz_lit(parse_wall(as_of)).alias("alert_datetime"), "analyst", "position",
                       "ticker", F.col("ticker_count").cast("long"), recipients.alias("recipients"),
                       "subject", "body_html")
