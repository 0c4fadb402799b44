"""Readers: saved page files, JSON-lines comment streams, zone-aware wall times."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retailpulse.functions.times import comment_time, local_time
from retailpulse.operators import orders as O
from retailpulse.sources.tables import comment_stream, saved_pages


def test_saved_pages_from_files(spark, work_dir):
    folder = f"{work_dir}/pages"
    os.makedirs(folder, exist_ok=True)
    # made-up saved pages: one with the table, one error page
    with open(f"{folder}/a.html", "w") as f:
        f.write('<table id="topOrdersTable"><tbody><tr><td><span>1</span></td><td><span>GME</span></td>'
                '</tr></tbody></table>')
    with open(f"{folder}/b.html", "w") as f:
        f.write("<html>try again later</html>")
    pages = saved_pages(spark, folder, "2021-02-01 15:00:00")
    assert pages.count() == 2
    rows = O.parse_order_rows(O.order_table_rows(pages)).collect()
    assert [(r.rank, r.symbol) for r in rows] == [("1", "GME")]
    assert rows[0].page_file.endswith("a.html") and rows[0].process_datetime == dt.datetime(2021, 2, 1, 15)


def test_json_comment_stream(spark, work_dir):
    folder = f"{work_dir}/json_landing"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/part-0.json", "w") as f:
        f.write('{"name": "t1_a", "id": "a", "parent_id": "t3_p", "body": "GME calls", "ups": 3, '
                '"downs": 0, "score": 3, "created_utc": 1614556800.0, "permalink": "/a", "link_title": "t"}\n')
    s = comment_stream(spark, folder, fmt="json")
    q = s.writeStream.format("memory").queryName("json_comments").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.sql("SELECT id, body, ups FROM json_comments").collect()
    assert [tuple(r) for r in rows] == [("a", "GME calls", 3)]


def test_local_time_follows_daylight_saving(spark):
    df = spark.createDataFrame([(1614556800.0,), (1625097600.0,)], "e double")  # 2021-03-01, 2021-07-01 UTC
    got = [tuple(r) for r in df.select(local_time("e"), local_time("e", "-08:00"), comment_time("e")).collect()]
    assert got[0] == (dt.datetime(2021, 2, 28, 16), dt.datetime(2021, 2, 28, 16), dt.datetime(2021, 2, 28, 16))
    assert got[1] == (dt.datetime(2021, 6, 30, 17), dt.datetime(2021, 6, 30, 16), dt.datetime(2021, 6, 30, 16))
