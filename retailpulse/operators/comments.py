"""Comment records: normalization, parent context, dedup, publishing, thread roots.

The parent of a comment is another landed comment (``name == parent_id``).
Looking it up is a self-join; only replies to comments (parent ``t1_...``) take
part, so the many top-level replies of one hot thread (parent ``t3_...``) never
crowd a single join partition.  Each name is first reduced to one row by an
aggregate with map-side combine, which also absorbs exact repeats.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.text import absolute_url, cut
from retailpulse.functions.times import comment_time
from retailpulse.schemas import COMMENT_RECORD, RAW_COMMENTS
from retailpulse.session import cut_lineage

# Root of the forum site; stored permalinks are site-relative.
FORUM_SITE = "https://www.example.com"
BODY_CHARS = 1000
COMMENT_PREFIX = "t1_"
POST_PREFIX = "t3_"

RECORD_COLUMNS = [f.name for f in COMMENT_RECORD.fields]
RAW_COLUMNS = [f.name for f in RAW_COMMENTS.fields]


def best_row_per_name(raw: DataFrame, cols: list[str]) -> DataFrame:
    """One row per non-null name: the one with the largest score, then largest ups.

    Remaining ties (different rows stored under one name) go to the largest id,
    then body, then the other columns, so the choice is the same on every run.  Returned columns are
    prefixed 'p_' and keyed by p_name.
    """
    order = ["score", "ups", "id", "body"]
    pick = F.max(F.struct(*order, *[c for c in cols if c not in order]))  # one struct, so that each body is shuffled once
    g = raw.where(F.col("name").isNotNull()).groupBy("name").agg(pick.alias("p"))
    return g.select(F.col("name").alias("p_name"), *[F.col(f"p.{c}").alias(f"p_{c}") for c in cols])


def with_parent(comments: DataFrame, parents: DataFrame, parent_cols: list[str]) -> DataFrame:
    """Left-join parent fields (from best_row_per_name) on parent_id, comment parents only.

    Rows whose parent is a post or missing get null parent fields without
    entering the join.
    """
    is_reply = F.coalesce(F.col("parent_id").startswith(COMMENT_PREFIX), F.lit(False))
    replies = comments.where(is_reply)
    others = comments.where(~is_reply)
    joined = replies.join(parents, replies["parent_id"] == parents["p_name"], "left").drop("p_name")
    for c in parent_cols:
        others = others.withColumn(f"p_{c}", F.lit(None).cast(parents.schema[f"p_{c}"].dataType))
    return joined.unionByName(others)


def normalize_comments(raw: DataFrame, keep: list[str] | None = None,
                       parents_raw: DataFrame | None = None) -> DataFrame:
    """Raw comments as the 18-field comment record; rows missing name or body dropped.

    Bodies are cut to 1,000 characters, times become stored wall time (epoch minus
    8 hours), permalinks become absolute, and the six submission_* fields describe
    the parent comment (null when it is a post or did not land).  Repeated rows stay.
    keep names extra raw columns to carry along (e.g. parent_id for publishing);
    parents are looked up in parents_raw (default: raw itself).
    """
    keep = keep or []
    comments = raw.where(F.col("name").isNotNull() & F.col("body").isNotNull())
    parent_cols = ["body", "id", "permalink", "ups", "downs", "likes"]
    parents = best_row_per_name(raw if parents_raw is None else parents_raw, parent_cols)
    j = with_parent(comments, parents, parent_cols)
    return j.select(
        "name",
        cut("body", BODY_CHARS).alias("comment_body"),
        F.col("likes").alias("comment_likes"),
        F.col("author").alias("comment_author"),
        F.col("id").alias("comment_id"),
        F.col("ups").alias("comment_ups"),
        F.col("downs").alias("comment_downs"),
        F.col("score").alias("comment_score"),
        comment_time("created_utc").alias("created_utc"),
        absolute_url(FORUM_SITE, "permalink").alias("comment_permalink"),
        "link_title",
        cut("p_body", BODY_CHARS).alias("submission_body"),
        F.col("p_id").alias("submission_id"),
        absolute_url(FORUM_SITE, "p_permalink").alias("submission_permalink"),
        F.col("p_ups").alias("submission_ups"),
        F.col("p_downs").alias("submission_downs"),
        F.col("p_likes").alias("submission_likes"),
        F.lit("comment").alias("post_type"),
        *keep)


def attach_parent(raw: DataFrame) -> DataFrame:
    """One row per comment id with its parent comment's id, body and ups.

    The comment's own fields come from its row with the largest score, then ups;
    so do the parent's.  A post parent or a parent that never landed gives nulls.
    """
    me = raw.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by(F.col("parent_id"), F.struct(F.col("score"), F.col("ups"), F.col("name"),
                                              F.col("parent_id"))).alias("parent_id"))
    parents = best_row_per_name(raw, ["id", "body", "ups"])
    j = with_parent(me, parents, ["id", "body", "ups"])
    return j.select(F.col("id").alias("comment_id"), F.col("parent_id").alias("parent_name"),
                    F.col("p_id").alias("parent_id"), F.col("p_body").alias("parent_body"),
                    F.col("p_ups").alias("parent_ups"))


def distinct_comments(raw: DataFrame) -> DataFrame:
    """Whole-row dedup with the number of copies; NULLs compare equal.

    A re-fetched comment with a changed score is a separate row.  Copies are
    counted by a grouped aggregate with map-side combine, so even one row copied
    a billion times shuffles one partial count per map task.
    """
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def comment_messages(raw: DataFrame, parents_raw: DataFrame | None = None) -> DataFrame:
    """Every normalized comment as a (key, value) message keyed by its parent's name.

    value is the 18-field record as JSON (NTZ times as ISO text, nulls omitted).
    Parsing it back with the record schema gives the normalized row.
    """
    n = normalize_comments(raw, keep=["parent_id"], parents_raw=parents_raw)
    return n.select(F.col("parent_id").alias("key"),
                    F.to_json(F.struct(*[F.col(c) for c in RECORD_COLUMNS])).alias("value"))


def parse_comment_message(value) -> F.Column:
    """The comment record struct held in a published message value."""
    return F.from_json(value, COMMENT_RECORD)


def thread_roots(raw: DataFrame) -> DataFrame:
    """For every comment name, the post (or missing id) at the root of its reply chain.

    A chain of length L takes about log2(L) rounds (see ``_follow``).  A chain is finished
    when its target is a post ('t3_') or names no comment.  One longer than the number of
    names runs into a cycle; it stops at the cycle's first member on its way, after one lap
    (complete=false).
    """
    # a name stored under several rows links through its smallest parent id
    links = (raw.where(F.col("name").isNotNull()).groupBy("name")
                .agg(F.min("parent_id").alias("parent_id")))
    names = links.select(F.col("name").alias("n"))
    cap = names.count()
    # one link from every name; finished when the target is terminal
    cur = _follow(links.join(names, links["parent_id"] == names["n"], "left")
                  .select("name", F.col("parent_id").alias("target"), F.lit(1).cast("long").alias("depth"),
                          F.col("n").isNull().alias("done")), cap)
    roots = cur.where(F.col("depth") <= cap).select(
        "name", F.col("target").alias("root_id"), F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("target").startswith(POST_PREFIX), F.lit(False)).alias("complete"))
    cyclic = cur.where(F.col("depth") > cap).select("name", "target")
    return roots if cyclic.isEmpty() else roots.unionByName(_cycle_roots(links, cyclic, cap))


def _follow(cur: DataFrame, cap: int) -> DataFrame:
    """Follow (name, target, depth, done) until every chain is done or deeper than cap.

    Each round joins every open chain with that of its target, which doubles its depth.
    Lineage is cut after each, so a lost executor does not replay earlier rounds.
    """
    cur = cut_lineage(cur)
    while not cur.where(~F.col("done")).isEmpty():
        other = cur.select(F.col("name").alias("b_name"), F.col("target").alias("b_target"),
                           F.col("depth").alias("b_depth"), F.col("done").alias("b_done"))
        # finished chains stay out of the join: many end at the same post
        depth = F.col("depth") + F.col("b_depth")
        longer = cur.where(~F.col("done")).join(other, F.col("target") == F.col("b_name")).select(
            "name", F.col("b_target").alias("target"), depth.alias("depth"), (F.col("b_done") | (depth > cap)).alias("done"))
        cur = cut_lineage(longer.unionByName(cur.where("done")))
    return cur


def _cycle_roots(links: DataFrame, cyclic: DataFrame, cap: int) -> DataFrame:
    """Root and depth of chains that run into a cycle, which end where they enter it.

    All these chains were followed equally far, past every tail, so their targets are
    exactly the members of the cycles.  Each member then learns the smallest name on its
    cycle, from twice as many members in each round, and the members that share it give the
    cycle's length.  What leads into a cycle is followed to its first member.

    Both start from links by semi-joins alone: Spark estimates other joins at the product of
    their sides, a number whose digits double in each round and would go on from before.
    """
    on_cycle = cut_lineage(cyclic.select(F.col("target").alias("name")).distinct())
    ring = cut_lineage(links.join(on_cycle, "name", "left_semi").select(
        "name", F.col("parent_id").alias("target"), F.col("name").alias("low"), F.lit(True).alias("moved")))
    while not ring.where("moved").isEmpty():
        other = ring.select(F.col("name").alias("b_name"), F.col("target").alias("b_target"), F.col("low").alias("b_low"))
        ring = cut_lineage(ring.join(other, F.col("target") == F.col("b_name")).select(
            "name", F.col("b_target").alias("target"), F.least("low", "b_low").alias("low"), (F.col("b_low") < F.col("low")).alias("moved")))
    members = cut_lineage(ring.join(ring.groupBy("low").agg(F.count("*").alias("lap")), "low").select(F.col("name").alias("member"), "lap"))

    tails = links.join(cyclic, "name", "left_semi").join(on_cycle, "name", "left_anti").select(
        "name", F.col("parent_id").alias("target"), F.lit(1).cast("long").alias("depth"))
    entry = on_cycle.select(F.col("name").alias("target"))
    tails = _follow(tails.join(entry, "target", "left_semi").withColumn("done", F.lit(True))
                    .unionByName(tails.join(entry, "target", "left_anti").withColumn("done", F.lit(False))), cap)
    ends = tails.unionByName(members.select(F.col("member").alias("name"), F.col("member").alias("target"),
                                            F.lit(0).cast("long").alias("depth"), F.lit(True).alias("done")))
    return ends.join(members, F.col("target") == F.col("member")).select(
        "name", F.col("target").alias("root_id"), (F.col("depth") + F.col("lap")).cast("int").alias("depth"), F.lit(False).alias("complete"))
