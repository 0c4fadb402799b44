"""From raw documents to training sequences, in five stages.

Each stage takes and returns the columns of ``documents`` (the last returns packed
pieces), and its result is written before the next one starts, so a lost executor costs
at most one stage.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/sequences")
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.boilerplate import drop_boilerplate
from retailpulse.llm.mixing import mix_sources, with_domain
from retailpulse.llm.neardup import near_duplicates
from retailpulse.llm.packing import pack_documents
from retailpulse.llm.quality import judge_quality
from retailpulse.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return docs.join(judge_quality(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that many documents of a source share."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents by domain, language and source weights; some come in several epochs."""
    return mix_sources(with_domain(docs), ["domain", "lang", "source"]).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack into sequences, with the tokenizer from the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", cut_boilerplate),
    ("near-duplicate removal", keep_one_of_copies),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder root."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
