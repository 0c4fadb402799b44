"""Language identification as a mixture of languages.

Every language is a distribution over hashed byte 3-grams, learned from labelled texts.
A document is taken as drawn from a mixture of them; expectation-maximisation finds the
proportions that make its n-grams likeliest.  More languages always fit a little better,
so the set of languages is the one with the best likelihood less a penalty for each.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.llm.textbytes import text_blocks

BUCKETS = 4096
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[:65] = _LOWER[91:97] = _LOWER[123:128] = 32  # digits, signs and controls read as spaces


def gram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, counts by text and bucket) for blocks of texts, in order."""
    for first, offsets, data in text_blocks(column, 1 << 19):
        codes = _LOWER[data]
        grams = (codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)) if len(codes) > 2 else codes[:0]
        bucket = (grams * np.uint32(2654435761)) >> np.uint32(20)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(grams)]
        # Grams of spaces alone say nothing; those over the end of a text belong to no text.
        keep = (grams != 0x202020) & (np.repeat(offsets[1:], np.diff(offsets))[:len(grams)] - np.arange(len(grams)) > 2)
        # Texts are counted a few hundred at a time, as each takes a row of all buckets.
        for low in range(0, len(offsets) - 1, 256):
            high = min(low + 256, len(offsets) - 1)
            a, b = np.searchsorted(text, [low, high])
            cells = (text[a:b] - low) * BUCKETS + bucket[a:b]
            yield first + low, np.bincount(cells[keep[a:b]], minlength=(high - low) * BUCKETS).reshape(-1, BUCKETS)


def learn_profiles(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the share of every bucket in each, over all rows of (text, lang).

    Each task sums its rows; what reaches the driver is one number per language and
    bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy(zero_copy_only=False)
            for first, counts in gram_counts(batch.column("text")):
                own = langs[first:first + len(counts)]
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + counts[own == lang].sum(0)
        for lang, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())],
                ["lang", "bucket", "n"])

    sums = (labelled.select("text", "lang").where("lang is not null and text is not null")
            .mapInArrow(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(sums["lang"].unique())
    counts = np.full((len(langs), BUCKETS), 0.5)
    np.add.at(counts, (np.searchsorted(langs, sums["lang"].to_numpy(str)) if langs else [], sums["bucket"].to_numpy(int)), sums["n"].to_numpy(float))
    return langs, counts / counts.sum(1, keepdims=True)


def fit_mixture(counts: np.ndarray, profiles: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Language proportions of each text and their log-likelihood.

    start: first proportions; a language at 0 stays out.
    """
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    share = start
    for _ in range(rounds):
        share = share * ((counts / (share @ profiles)) @ profiles.T) / total
        share = share / np.maximum(share.sum(1, keepdims=True), 1e-300)
    return share, (counts * np.log(share @ profiles)).sum(1)


def infer_languages(counts: np.ndarray, profiles: np.ndarray, penalty: float = 12.0,
                    rounds: int = 8) -> np.ndarray:
    """Proportions of the chosen language set of each text (0 for languages left out).

    Sets grow in the order of the proportions found with all languages at once; each
    further language must raise the log-likelihood by ``penalty`` times the logarithm of
    the number of n-grams.
    """
    counts = counts.astype(float)
    everything, _ = fit_mixture(counts, profiles, np.full((len(counts), len(profiles)), 1 / len(profiles)), rounds)
    order = np.argsort(-everything, axis=1, kind="stable")
    price = penalty * np.log(counts.sum(1) + 1)
    rows = np.arange(len(counts))
    start = np.zeros_like(everything)
    best, best_value = None, None
    for size in range(1, len(profiles) + 1):
        start[rows, order[:, size - 1]] = 1
        share, value = fit_mixture(counts, profiles, start / size, rounds if size > 1 else 0)
        value = value - price * size
        if best is None:
            best, best_value = share, value
        else:
            better = value > best_value
            best = np.where(better[:, None], share, best)
            best_value = np.maximum(value, best_value)
    return best


def identify_languages(docs: DataFrame, langs: list[str], profiles: np.ndarray) -> DataFrame:
    """(doc_id, lang_pred, score, languages) for every document.

    lang_pred is the language with the largest proportion and score that proportion;
    ``languages`` lists ``language:percent`` of all languages in the chosen set.  Texts
    that are null or have no letter, and all texts if no language was learned, give
    ``und`` with score 0.  Repeated rows are judged each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("has_letter").to_numpy(zero_copy_only=False)
            pred, score, mixed = [], [], []
            for first, counts in gram_counts(batch.column("text")) if langs else ():
                shares = infer_languages(counts, profiles)
                for share, ok in zip(shares, known[first:first + len(counts)]):
                    top = int(share.argmax())
                    pred.append(langs[top] if ok else "und")
                    score.append(min(1.0, float(share[top])) if ok else 0.0)
                    mixed.append(",".join(f"{langs[i]}:{100 * share[i]:.0f}" for i in np.argsort(-share) if share[i] >= 0.005) if ok else "")
            if not langs:
                pred, score, mixed = ["und"] * len(batch), [0.0] * len(batch), [""] * len(batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(pred, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(mixed, pa.string())], ["doc_id", "lang_pred", "score", "languages"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", letters).mapInArrow(
        judge, f"doc_id {kind}, lang_pred string, score double, languages string")


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    langs, profiles = learn_profiles(docs.where(~held_out()))
    found = identify_languages(docs, langs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
