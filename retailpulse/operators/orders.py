"""Broker top-orders: saved pages to typed rows, loading, cleaning and chart alignment.

Pages are parsed with built-in regular expressions (the top-orders table is a
flat table of eight cells per row) and entities are decoded with built-in array
functions, so the whole parse runs inside the JVM.  One page is one row, so
parsing is a narrow map with no shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.numbers import int_text, num_text
from retailpulse.functions.text import (absolute_url, clean_key, decode_entities, strip_tags,
                                        strip_ws)
from retailpulse.functions.times import ntz_lit, parse_day, text_day
from retailpulse.session import cut_lineage, spread

TOP_ORDERS_TABLE_ID = "topOrdersTable"
# Root of the broker site; news links on the page are site-relative.
BROKER_SITE = "https://broker.example.com"

# Widths of the stored order table's text columns, in the order they are checked.
STORED_WIDTHS = [("rank", 10), ("symbol", 20), ("company_name", 100), ("news_title", 500),
                 ("new_url", 1000)]
_INT32 = (-2147483648, 2147483647)

ORDER_FLOW_COLUMNS = ["process_datetime", "rank", "symbol", "company_name", "abs_price_change",
                      "rel_price_change", "buy_order_quantity", "buy_ratio", "sell_ratio",
                      "sell_order_quantity", "news_title", "new_url"]


def order_table_rows(pages: DataFrame, table_id: str = TOP_ORDERS_TABLE_ID) -> DataFrame:
    """Body rows of the page table with the given id, one row per <tr> of its <tbody>.

    cells holds the untouched inner HTML of the row's <td> elements, in order.
    Pages without the table give no rows; other tables are ignored.
    """
    own_id = rf"(?-i:\"{table_id}\"|'{table_id}'|{table_id}(?=[\s>]))"
    table = F.regexp_extract(
        "html", rf"(?is)<table(?:\s[^>]*?)?\sid\s*=\s*{own_id}[^>]*>(.*?)</table\s*>", 1)
    body = F.regexp_extract(table, r"(?is)<tbody\b[^>]*>(.*?)</tbody\s*>", 1)
    rows = F.regexp_extract_all(body, F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), 1)
    exploded = spread(pages).select("page_file", "process_datetime",
                                    F.posexplode(rows).alias("row_pos", "row_html"))
    cells = F.regexp_extract_all("row_html", F.lit(r"(?is)<td\b[^>]*>(.*?)</td\s*>"), 1)
    return exploded.select("page_file", "process_datetime", F.col("row_pos").cast("int"),
                           cells.alias("cells"))


_SPAN = r"(?is)<span\b[^>]*>(.*?)</span\s*>"


def _clean(c) -> F.Column:
    """Entity-decoded text with outer white space removed."""
    return strip_ws(decode_entities(c))


def _attr_value(tag_html: F.Column, attr: str) -> F.Column:
    """The double-quoted attribute value in a tag, or null when the attribute is absent."""
    found = F.regexp_extract_all(tag_html, F.lit(rf"(?is)\b{attr}\s*=\s*\"([^\"]*)\""), 1)
    return F.get(found, 0)


def _blank_null(c: str) -> F.Column:
    return F.when(F.col(c) != "", F.col(c))


def parse_order_rows(rows: DataFrame, site: str = BROKER_SITE) -> DataFrame:
    """Eight-cell top-order rows as typed fields; each unreadable field is null on its own.

    rank and symbol are the span texts of cells 0 and 1 ('' for an empty span);
    company_name is all text of cell 2; cell 3 holds the price change and the
    relative change in '(...%)'; cells 4 and 6 are quantities with thousands
    separators; cell 5's image title reads 'B% Buys, S% Sells'; cell 7's link
    gives the news title and a site-relative href.  Quantities are also kept as
    wide integers (buy_qty_wide, sell_qty_wide) for range checks.

    The work is staged in projections (raw pieces, then decoded text, then typed
    fields) so every piece of a cell is extracted and decoded once.
    """
    def span(i):
        # first span's inner HTML, or null when the cell has no span
        return F.get(F.regexp_extract_all(F.get(F.col("cells"), i), F.lit(_SPAN), 1), 0)
    cell = [F.get(F.col("cells"), i) for i in range(8)]
    img = F.get(F.regexp_extract_all(cell[5], F.lit(r"(?is)(<img\b[^>]*>)"), 1), 0)
    link = F.get(F.regexp_extract_all(cell[7], F.lit(r"(?is)(<a\b[^>]*>)"), 1), 0)
    pieces = rows.select(
        "page_file", "row_pos", "process_datetime",
        strip_tags(span(0)).alias("r_rank"), strip_tags(span(1)).alias("r_symbol"),
        strip_tags(cell[2]).alias("r_company"), strip_tags(span(3)).alias("r_price"),
        strip_tags(cell[3]).alias("r_price_cell"), strip_tags(span(4)).alias("r_buys"),
        strip_tags(span(6)).alias("r_sells"), _attr_value(img, "title").alias("r_ratio"),
        _attr_value(link, "title").alias("r_news"), _attr_value(link, "href").alias("r_href"))
    texts = pieces.select(
        "page_file", "row_pos", "process_datetime",
        *[_clean(c).alias(c[2:]) for c in ["r_rank", "r_symbol", "r_company", "r_price", "r_price_cell",
                                            "r_ratio", "r_news", "r_href"]],
        F.regexp_replace(_clean("r_buys"), ",", "").alias("buys"),
        F.regexp_replace(_clean("r_sells"), ",", "").alias("sells"))

    def wide(c):
        # digits beyond what a decimal holds are out of any range
        return F.when(F.col(c).rlike(r"^[+-]?[0-9]+$"),
                      F.coalesce(F.col(c).try_cast("decimal(38,0)"), F.lit("9" * 38).cast("decimal(38,0)")))
    return texts.select(
        "page_file", "row_pos", "process_datetime",
        "rank", "symbol",
        _blank_null("company").alias("company_name"),
        num_text("price").alias("abs_price_change"),
        (num_text(F.regexp_extract("price_cell", r"\(\s*([+-]?[0-9.]+)\s*%\s*\)", 1)) / 100.0)
        .alias("rel_price_change"),
        int_text("buys").try_cast("int").alias("buy_order_quantity"),
        (num_text(F.regexp_extract("ratio", r"([0-9.]+)\s*%\s*Buys", 1)) / 100.0).alias("buy_ratio"),
        (num_text(F.regexp_extract("ratio", r"([0-9.]+)\s*%\s*Sells", 1)) / 100.0).alias("sell_ratio"),
        int_text("sells").try_cast("int").alias("sell_order_quantity"),
        _blank_null("news").alias("news_title"),
        absolute_url(site, _blank_null("href")).alias("new_url"),
        wide("buys").alias("buy_qty_wide"), wide("sells").alias("sell_qty_wide"))


def reject_reason(df: DataFrame) -> F.Column:
    """First reason the stored order table cannot accept a parsed row, else null."""
    reason = F.lit(None).cast("string")
    checks = [(F.length(F.col(name)) > width, f"too_long:{name}") for name, width in STORED_WIDTHS]
    for wide, name in (("buy_qty_wide", "buy_order_quantity"), ("sell_qty_wide", "sell_order_quantity")):
        checks.append(((F.col(wide) < _INT32[0]) | (F.col(wide) > _INT32[1]), f"out_of_range:{name}"))
    for cond, label in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
    return reason


def split_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with page_file, row_pos and reason)."""
    tagged = parsed.withColumn("reason", reject_reason(parsed))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull()).select("page_file", "row_pos", "reason")
    return accepted, rejected


def new_order_rows(parsed: DataFrame, existing: DataFrame) -> DataFrame:
    """Parsed rows to insert: accepted, and (capture time, symbol) neither stored nor seen before.

    Symbols compare upper-cased and right-trimmed; a null symbol never matches, so
    such rows are always new.  Among new rows sharing a key the one from the
    lexically first page, then lowest row position, wins (with a column `landed`,
    the one from the page that landed first); rejected rows (a non-null
    `reason` column, when present) never win or block a key.  One pass: an anti
    join against the stored keys (null keys never match), then row_number per key,
    where a row without a key is a group of its own so keyless rows never gather in
    one task.  The reject test is applied after the window, so the optimizer cannot
    push it below the parse and evaluate the parse twice.
    """
    keyed = parsed.withColumn("symbol_key", clean_key("symbol"))
    if "reason" not in keyed.columns:
        keyed = keyed.withColumn("reason", F.lit(None).cast("string"))
    stored = (existing.select("process_datetime", clean_key("symbol").alias("symbol_key"))
              .where(F.col("symbol_key").isNotNull() & F.col("process_datetime").isNotNull())
              .distinct())
    fresh = keyed.join(stored, ["process_datetime", "symbol_key"], "left_anti")
    has_key = F.col("symbol_key").isNotNull() & F.col("process_datetime").isNotNull()
    group = F.when(has_key, F.struct(F.col("process_datetime").cast("string").alias("a"),
                                     F.col("symbol_key").alias("b"))) \
             .otherwise(F.struct(F.col("page_file").alias("a"), F.col("row_pos").cast("string").alias("b")))
    w = Window.partitionBy(group).orderBy(F.col("reason").isNotNull().asc(),
                                          F.col("landed" if "landed" in fresh.columns else "page_file").asc(),
                                          F.col("row_pos").asc())
    ranked = fresh.withColumn("_n", F.row_number().over(w))
    return ranked.where((F.col("_n") == 1) & F.col("reason").isNull()).drop("_n", "symbol_key", "reason")


def order_page_ingest(pages: DataFrame, existing: DataFrame, parse_once: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows to insert with the stored table's twelve columns, rejected rows with reasons).

    With parse_once the parsed rows are checkpointed, for callers that use both results.
    A column `landed` of the pages, if there is one, orders them by arrival.
    """
    parsed = parse_order_rows(order_table_rows(pages))
    parsed = parsed.withColumn("reason", reject_reason(parsed))
    if parse_once:
        parsed = cut_lineage(parsed)
    if "landed" in pages.columns:
        parsed = parsed.join(pages.select("page_file", "landed"), "page_file")
    inserted = new_order_rows(parsed, existing)
    rejected = parsed.where(F.col("reason").isNotNull()).select("page_file", "row_pos", "reason")
    return inserted.select(*ORDER_FLOW_COLUMNS), rejected


# ---------------------------------------------------------------- stored order table

def latest_order_snapshot(flow: DataFrame) -> DataFrame:
    """Each symbol's rows from its most recent capture (ties and repeats all kept).

    The per-symbol latest time is an aggregate (partial, so a hot symbol costs one
    row per map task) joined back on (symbol, time).
    """
    f = flow.withColumn("symbol", clean_key("symbol")).where(F.col("symbol").isNotNull())
    latest = f.groupBy("symbol").agg(F.max("process_datetime").alias("process_datetime"))
    return (f.join(latest, ["symbol", "process_datetime"], "left_semi")
             .select("process_datetime", "rank", "symbol", "buy_order_quantity",
                     "sell_order_quantity", "buy_ratio"))


def order_flow_clean(flow: DataFrame) -> DataFrame:
    """One row per (capture time, cleaned symbol), retried captures removed.

    Of rows sharing a key the one with most non-null columns wins, then the
    smallest rank text, buy and sell quantities (nulls last).
    """
    f = (flow.withColumn("symbol", clean_key("symbol"))
             .where(F.col("symbol").isNotNull() & F.col("process_datetime").isNotNull()))
    filled = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in ORDER_FLOW_COLUMNS)

    def nulls_last(c):
        return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))
    best = f.groupBy("process_datetime", "symbol").agg(F.min(F.struct(
        (-filled).alias("neg_filled"), nulls_last("rank").alias("r"),
        nulls_last("buy_order_quantity").alias("b"), nulls_last("sell_order_quantity").alias("s"),
        F.col("buy_ratio").alias("buy_ratio"))).alias("w"))
    return best.select(
        "process_datetime", "symbol",
        int_text(F.col("w.r.v")).try_cast("int").alias("rank_num"),
        F.col("w.b.v").alias("buy_order_quantity"), F.col("w.s.v").alias("sell_order_quantity"),
        F.col("w.buy_ratio").alias("buy_ratio"))


def order_snapshot_conflicts(flow: DataFrame) -> DataFrame:
    """(day, symbol) groups whose captures disagree on rank, buys or sells.

    Value lists hold the sorted distinct non-null values; they are bounded by the
    number of captures on one day.
    """
    f = (flow.select(F.to_date("process_datetime").alias("day"), clean_key("symbol").alias("symbol"),
                     "process_datetime", int_text("rank").try_cast("int").alias("rank_i"),
                     "buy_order_quantity", "sell_order_quantity")
         .where(F.col("symbol").isNotNull()))
    g = f.groupBy("day", "symbol").agg(
        F.count_distinct("process_datetime").alias("captures"),
        F.array_sort(F.collect_set("rank_i")).alias("rank_values"),
        F.array_sort(F.collect_set("buy_order_quantity")).alias("buy_values"),
        F.array_sort(F.collect_set("sell_order_quantity")).alias("sell_values"))
    return g.where((F.size("rank_values") > 1) | (F.size("buy_values") > 1) |
                   (F.size("sell_values") > 1))


# ---------------------------------------------------------------- chart alignment

def _flow_side(flow: DataFrame) -> DataFrame:
    return flow.select(F.to_date("process_datetime").alias("order_day"),
                       clean_key("symbol").alias("symbol"), "process_datetime", "rank",
                       "buy_order_quantity", "sell_order_quantity")


def _mention_side(daily: DataFrame) -> DataFrame:
    return daily.select(text_day("stock_match_date").alias("mention_day"),
                        clean_key("ticker").alias("ticker"),
                        int_text("post_count").alias("post_count"),
                        F.col("put").cast("long").alias("put"), F.col("call").cast("long").alias("call"))


def flow_mention_alignment(flow: DataFrame, daily: DataFrame) -> DataFrame:
    """Full outer join of order rows and daily mention rows on (symbol, date).

    Rows with a null key on either side cannot match; they bypass the join and
    appear once, unpartnered, so they never pile up in one join partition.
    """
    o = _flow_side(flow)
    m = _mention_side(daily)
    o_key = F.col("symbol").isNotNull() & F.col("order_day").isNotNull()
    m_key = F.col("ticker").isNotNull() & F.col("mention_day").isNotNull()
    joined = o.where(o_key).join(
        m.where(m_key),
        (F.col("symbol") == F.col("ticker")) & (F.col("order_day") == F.col("mention_day")), "full")
    cols = ["order_day", "symbol", "process_datetime", "rank", "buy_order_quantity",
            "sell_order_quantity", "mention_day", "ticker", "post_count", "put", "call"]
    o_only = o.where(~o_key)
    m_only = m.where(~m_key)
    return (joined.select(*cols)
            .unionByName(o_only, allowMissingColumns=True)
            .unionByName(m_only, allowMissingColumns=True)
            .select(*cols))


def _agreed(c: str) -> F.Column:
    return F.when(F.min(c) == F.max(c), F.min(c))


def attention_vs_flow(flow: DataFrame, daily: DataFrame, start="2020-12-16",
                      symbols: list[str] | None = None) -> DataFrame:
    """Chart data per mention day and ticker: rank, buys and sells beside post, call and put sums.

    Only joined rows with a mention-side day on or after start count, so order-only
    rows drop; with a symbol list only those order symbols count.  rank, buys and
    sells are the group's value when all non-null values agree, else null; sums
    run over joined rows, so two captures on a day double them.
    """
    # The bounds on stored columns reach the scans; a day never sorts before its own text.
    first_day = parse_day(start).isoformat()
    o = _flow_side(flow.where(F.col("process_datetime") >= ntz_lit(first_day)))
    o = o.withColumn("rank_i", int_text("rank").try_cast("int"))
    m = _mention_side(daily.where(F.col("stock_match_date") >= F.lit(first_day)))
    m = m.where(F.col("mention_day") >= F.lit(first_day).cast("date"))
    if symbols is not None:
        o = o.where(F.col("symbol").isin(*[s.upper().rstrip() for s in symbols]))
        how = "inner"
    else:
        how = "left"
    j = m.join(o, (F.col("symbol") == F.col("ticker")) & (F.col("order_day") == F.col("mention_day")), how)
    return (j.groupBy(F.col("mention_day").alias("day"), "ticker")
             .agg(_agreed("rank_i").alias("rank"),
                  _agreed("buy_order_quantity").alias("buy_order_quantity"),
                  _agreed("sell_order_quantity").alias("sell_order_quantity"),
                  F.sum("post_count").alias("post_count"), F.sum("call").alias("call_count"),
                  F.sum("put").alias("put_count")))


def mention_order_context(mentions: DataFrame, flow: DataFrame) -> DataFrame:
    """Every mention with its ticker's latest broker capture at that moment.

    A capture holds from its own time to the symbol's next one.  That period is laid out
    over the days it covers, so mentions find it by ticker and day: a much-discussed ticker
    is spread over its days.  on_list says whether the capture was the newest of all.
    """
    clean = order_flow_clean(flow)
    # One row for each capture time of the whole list, a few a day.
    times = clean.select("process_datetime").distinct()
    newest = times.withColumn("newest_until", F.lead("process_datetime").over(Window.orderBy("process_datetime")))
    held = (clean.join(F.broadcast(newest), "process_datetime")
            .withColumn("until", F.lead("process_datetime").over(Window.partitionBy("symbol").orderBy("process_datetime"))))
    last_day = F.lit(mentions.agg(F.to_date(F.max("created_utc"))).first()[0]).cast("date")
    first, last = F.to_date("process_datetime"), F.coalesce(F.to_date("until"), last_day)
    by_day = held.where(first <= last).withColumn("day", F.explode(F.sequence(first, last)))
    m = mentions.select("comment_id", "ticker", "created_utc")
    at = ((clean_key(m["ticker"]) == by_day["symbol"]) & (F.to_date(m["created_utc"]) == by_day["day"])
          & (by_day["process_datetime"] <= m["created_utc"]) & (by_day["until"].isNull() | (m["created_utc"] < by_day["until"])))
    on_list = F.col("process_datetime").isNotNull() & (F.col("newest_until").isNull() | (F.col("created_utc") < F.col("newest_until")))
    return m.join(by_day, at, "left").select(
        "comment_id", "ticker", "created_utc", F.col("process_datetime").alias("captured_at"), F.col("rank_num").alias("order_rank"),
        F.col("buy_order_quantity").alias("buy_quantity"), F.col("sell_order_quantity").alias("sell_quantity"), on_list.alias("on_list"))
