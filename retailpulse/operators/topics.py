"""What the forum talks about: topics of comments, their typical words and their share of each week."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailpulse.functions.times import comment_time
from retailpulse.session import cut_lineage, spread

REMOVED_BODIES = ["[deleted]", "[removed]"]


def comment_topics(raw: DataFrame, topics: int = 12, typical_words: int = 10, min_comments: int = 5, max_share: float = 0.1,
                   max_words: int = 20_000, rounds: int = 30, seed: int = 3) -> DataFrame:
    """(week_start, topic, words, comment_count, share) of each topic and week, by latent Dirichlet allocation.

    A topic is a distribution over words, and a comment a mixture of topics.  share is the
    topic's part of all comments of the week, each split by its mixture; comment_count is the
    number of comments in which it is the largest part.  Weeks start on Monday.

    Words are runs of at least three letters, lower-cased, of whole bodies, without English
    stop words; those in fewer than min_comments comments or in more than max_share of them
    tell topics apart badly and don't count, and of the others the ``max_words`` most frequent
    ones do.  Comments without such words belong to no topic.  Copies of a comment count once.
    """
    words = F.regexp_extract_all(F.lower("body"), F.lit(r"\p{L}{3,}"), 0)
    known = spread(raw.where(F.col("id").isNotNull() & ~F.col("body").isin(REMOVED_BODIES) & F.col("created_utc").isNotNull())
                   .groupBy("id").agg(F.max_by(F.struct("body", "created_utc"), F.struct("score", "ups", "body")).alias("c")).select("c.*"))
    split = known.select(F.to_date(F.date_trunc("week", comment_time("created_utc"))).alias("week_start"), words.alias("all_words"))
    kept = cut_lineage(StopWordsRemover(inputCol="all_words", outputCol="words", locale="en_US").transform(split).drop("all_words"))
    result = "week_start date, topic int, words array<string>, comment_count bigint, share double"
    frequent = (kept.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
                .where(F.col("count").between(min_comments, max_share * kept.count())))
    vocabulary = [r["word"] for r in frequent.orderBy(F.desc("count"), "word").limit(max_words).collect()]
    if not vocabulary:
        return raw.sparkSession.createDataFrame([], result)

    counter = CountVectorizerModel.from_vocabulary(vocabulary, "words", "features")
    counts = cut_lineage(counter.transform(kept).select("week_start", "features"))
    held = counts.select("features").persist()  # every round reads them
    model = LDA(k=topics, maxIter=rounds, seed=seed, subsamplingRate=0.2).fit(held)
    held.unpersist()
    named = model.describeTopics(typical_words).collect()  # one row a topic
    names = F.array(*[F.array(*[F.lit(vocabulary[i]) for i in row["termIndices"]]) for row in sorted(named, key=lambda r: r["topic"])])

    parts = vector_to_array("topicDistribution")
    mixed = model.transform(counts).select("week_start", parts.alias("parts")).select("week_start", F.array_max("parts").alias("most"), F.posexplode("parts").alias("topic", "part"))
    # A comment without known words has no part in any topic.  Left out only here, as a filter would work out the mixtures once more.
    known = F.col("most") > 0
    return (mixed.groupBy("week_start", "topic").agg(F.count_if(known & (F.col("part") == F.col("most"))).alias("comment_count"), F.avg(F.when(known, F.col("part"))).alias("share"))
            .where(F.col("share").isNotNull())
            .select("week_start", "topic", F.get(names, F.col("topic")).alias("words"), "comment_count", "share"))
