"""Forecast of the broker's top-order list from earlier discussion and earlier lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.functions.times import parse_day
from retailpulse.operators.orders import order_flow_clean
from retailpulse.operators.signals import daily_posts


def order_list_forecast(daily: DataFrame, flow: DataFrame, universe: DataFrame, first_day="2021-01-01",
                        attention_days: int = 7, strength: float = 2.0) -> DataFrame:
    """How likely each listed symbol is to stand on the list of each capture day from first_day on.

    A symbol's own record, the share of earlier lists that it was on, is drawn towards the
    share of symbols as much discussed as it is now (in powers of two of the posts of the
    last ``attention_days`` days), as if that were ``strength`` further lists.  So a symbol
    that was never listed is judged by its attention, and one with a long record by that.
    Only rows dated before a day enter its forecast; with no earlier list it is one half.

    All work is on one row per symbol and capture day, which is also the size of the result.
    """
    lists = order_flow_clean(flow).select(F.to_date("process_datetime").alias("day"), F.col("symbol").alias("ticker")).distinct()
    days = lists.agg(F.collect_set("day")).scalar()  # at most one entry per calendar day
    grid = universe.select(F.upper("symbol").alias("ticker")).distinct().withColumn("day", F.explode(days))
    recent = (daily_posts(daily).withColumn("day", F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", attention_days))))
              .groupBy("ticker", "day").agg(F.sum("posts").alias("posts")))
    rows = (grid.join(lists.withColumn("listed", F.lit(1)), ["ticker", "day"], "left").join(recent, ["ticker", "day"], "left")
            .select("ticker", "day", F.coalesce("listed", F.lit(0)).alias("listed"),
                    F.floor(F.log2(F.greatest(F.coalesce("posts", F.lit(0)), F.lit(0)) + 1)).alias("attention")))

    earlier = lambda key: Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, key: F.coalesce(F.sum(column).over(earlier(key)), F.lit(0))
    alike = (rows.groupBy("attention", "day").agg(F.sum("listed").alias("listed"), F.count("*").alias("n"))
             .select("attention", "day", ((before("listed", "attention") + 1) / (before("n", "attention") + 2)).alias("usual")))
    record = rows.withColumn("hits", before("listed", "ticker")).withColumn("lists", F.row_number().over(
        Window.partitionBy("ticker").orderBy("day")) - 1)
    return (record.where(F.col("day") >= F.lit(parse_day(first_day))).join(alike, ["attention", "day"])
            .select("day", "ticker", (F.col("listed") == 1).alias("listed"),
                    ((F.col("hits") + strength * F.col("usual")) / (F.col("lists") + strength)).alias("probability")))
