"""Removing boilerplate lines: those that a large share of a site's pages have in common."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.session import cut_lineage


def _line_hash(line: Column) -> Column:
    """Hash of a line without surrounding blanks, tabs and carriage returns."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def site_boilerplate(docs: DataFrame, site: str, max_share: float, min_pages: int) -> DataFrame:
    """(site, lines): hashes of the lines on over ``max_share`` of a site's pages, and on ``min_pages``.

    Lines are counted once a page, and pages of equal text as one: what only copies of a
    page share is its content.  A site has at most (lines a page) / max_share such lines,
    however many pages it has, so the arrays stay short.
    """
    lines = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    pages = (docs.where(F.col(site).isNotNull() & F.col("text").isNotNull())
             .select(site, F.xxhash64("text").alias("page"), lines.alias("lines")).dropDuplicates([site, "page"]))
    pages = cut_lineage(pages)
    totals = pages.groupBy(site).agg(F.count("*").alias("pages"))
    blank = F.xxhash64(F.lit(""))
    counts = (pages.select(site, F.explode("lines").alias("line")).where(F.col("line") != blank)
              .groupBy(site, "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    return (counts.join(totals, site).where(F.col("n") > F.col("pages") * max_share)
            .groupBy(site).agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_share: float = 0.01, min_pages: int = 5,
                     broadcast_lines: int = 1_000_000) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and a column ``dropped_lines``, in place of one of that name.

    A line is boilerplate if it is on at least ``min_pages`` different pages of its site and
    on over ``max_share`` of them.  Lines are compared without surrounding blanks; blank
    lines stay.  Documents without a site or text stay as they are.  A document that was
    boilerplate alone keeps its row with an empty text.  Lists of up to
    ``broadcast_lines`` lines in all are sent to every task; beyond that Spark joins them
    by site.
    """
    found = cut_lineage(site_boilerplate(docs, site, max_share, min_pages))
    if (found.agg(F.sum(F.size("boilerplate"))).first()[0] or 0) <= broadcast_lines:
        found = F.broadcast(found)
    # As one column, the input can have columns of any name.
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(found, F.col(f"doc.{site}") == F.col(site), "left")
    text = F.col("doc.text")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("boilerplate", _line_hash(line)))
    cut = F.col("boilerplate").isNotNull() & text.isNotNull()
    out = joined.select("doc", F.when(cut, kept).alias("kept"), F.when(cut, F.size(lines)).alias("lines"))
    return out.select(*[F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(text).alias("text") if c == "text"
                        else F.col(f"doc.{c}").alias(c) for c in docs.columns if c != "dropped_lines"],
                      F.coalesce(F.col("lines") - F.size("kept"), F.lit(0)).cast("long").alias("dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, source, text, dropped_lines) of every document, its source taken as the site."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return drop_boilerplate(docs.select("doc_id", "source", "text"))
