"""Writing jobs: mention tables, the daily mention table rebuild, keyed messages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailpulse.operators import comments as C
from retailpulse.operators import extraction as X
from retailpulse.operators import trends as TR
from retailpulse.plans.comments import publish_comments, run_comment_mentions, run_daily_mentions_build
from retailpulse.schemas import COMMENT_RECORD, MENTIONS
from retailpulse.sources.tables import read_newest, read_table, symbol_universe
from tests.support import data_root


def test_comment_mentions_job_writes_tables(spark, work_dir):
    root = data_root("sf0.01")
    out = f"{work_dir}/writers/mentions"
    counts = f"{work_dir}/writers/counts"
    run_comment_mentions(spark, f"{root}/raw_comments.parquet", f"{root}/symbols.parquet", out, counts)
    stored = spark.read.parquet(out)
    assert set(f.name for f in MENTIONS.fields) <= set(stored.columns)
    raw = read_table(spark, root, "raw_comments")
    uni = symbol_universe(read_table(spark, root, "symbols"))
    want = Counter(map(tuple, X.comment_mentions(raw, uni).select("comment_id", "ticker", "created_utc").collect()))
    got = Counter(map(tuple, stored.select("comment_id", "ticker", "created_utc").collect()))
    assert got == want
    assert spark.read.parquet(counts).count() == X.action_counts(raw, uni).count()


def test_daily_rebuild_feeds_the_reports(spark, work_dir):
    root = data_root("sf0.01")
    out = f"{work_dir}/writers/daily"
    run_daily_mentions_build(spark, f"{root}/raw_comments.parquet", f"{root}/symbols.parquet", out)
    run_daily_mentions_build(spark, f"{root}/raw_comments.parquet", f"{root}/symbols.parquet", out)
    daily = read_newest(spark, out, "mentions_daily").drop("day")
    built = X.daily_mentions_build(read_table(spark, root, "raw_comments"),
                                   symbol_universe(read_table(spark, root, "symbols")))
    assert daily.count() == built.count()
    typed = TR.typed_mentions_daily(daily)
    assert typed.where(F.size("bad_fields") > 0).count() == 0
    assert TR.weekly_mention_change(daily, "2021-02-01 00:00:00").count() > 0


def daily_rows(df):
    return Counter(map(tuple, df.select("stock_match_date", "ticker", "post_count", "author_count", "put", "call", "pump", "dump").collect()))


def test_publish_keyed_messages(spark, work_dir):
    root = data_root("odd")
    path = f"{work_dir}/writers/messages"
    publish_comments(spark, f"{root}/raw_comments.parquet", "json", path=path)
    back = spark.read.schema("key string, value string").json(path)
    parsed = back.select("key", F.from_json("value", COMMENT_RECORD).alias("r"))
    norm = C.normalize_comments(read_table(spark, root, "raw_comments"), keep=["parent_id"])
    assert parsed.count() == norm.count()
    assert parsed.where(F.col("r.post_type") != "comment").count() == 0
