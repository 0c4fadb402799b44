"""Document quality rules: word statistics and divergence from language references.

Every document gets two histograms, of character classes and of common words.  Summed
over the documents of each language they form that language's references.  A document
whose histograms are far from those of every language is not running text: the distance
is the Jensen-Shannon distance (0 for equal, 1 for disjoint distributions), and texts too
short for a stable histogram are exempt.  All work is built-in column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse.session import cut_lineage

# Frequent function words; a document's use of them is compared with that of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "ist", "für", "im", "auf"),
    "fr": ("de", "la", "le", "et", "les", "des", "un", "une", "que", "pour", "du", "est"),
    "es": ("de", "la", "que", "el", "en", "los", "se", "del", "las", "por", "un", "con"),
}
# Character classes, each taken from what the classes before it leave; the rest is the last class.
CHARACTER_CLASSES = ("[a-z]+", "[A-Z]+", r"[\x20\x09-\x0D]+", "[0-9]+", "[#*$%&|<>]+", r"\p{L}+")
_SPACES, _SYMBOLS = 2, 4

WINDOW = 8


def repeated_window_words(codes: Column) -> Column:
    """Number of words lying in some run of WINDOW words that occurs twice or more.

    codes: a hash for each word.  Hashes of two, four and then eight words come from
    pairs of the hashes before.
    """
    def doubled(c: Column, apart: int) -> Column:
        return _let(c, lambda x: F.transform(F.slice(x, 1, F.greatest(F.size(x) - apart, F.lit(0))),
                                             lambda first, i: F.xxhash64(first, F.get(x, i + apart))))

    windows = codes
    for apart in (1, 2, 4):
        windows = doubled(windows, apart)

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = _let(ordered, lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) |
                                                 (F.get(s, i + 1)["h"] == x["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        widths = _let(starts, lambda s: F.transform(
            s, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(widths, F.lit(0), lambda a, x: a + x)

    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def _let(value: Column, body) -> Column:
    """body(value), with value computed once per row however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def document_features(docs: DataFrame) -> DataFrame:
    """Per document: word statistics, and the counts behind both histograms."""
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.select("doc_id", "lang", text.alias("text"), text.alias("left0"))
    for i, kind in enumerate(CHARACTER_CLASSES):
        out = out.select("doc_id", "lang", "text", *[f"chars{k}" for k in range(i)],
                         (F.char_length(f"left{i}") - F.char_length(F.regexp_replace(f"left{i}", kind, ""))).alias(f"chars{i}"),
                         F.regexp_replace(f"left{i}", kind, "").alias(f"left{i + 1}"))
    spaced = F.col("text")
    for space in "\t\n\x0b\x0c\r":  # one kind of space lets split() do without a regular expression
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    n = len(CHARACTER_CLASSES)
    classes = F.array(*[f"chars{k}" for k in range(n)], F.char_length(f"left{n}"))
    out = out.select("doc_id", "lang", "text", classes.alias("classes"),
                     F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w)).alias("codes"))
    common = [F.xxhash64(F.lit(w)) for w in sorted({w for own in COMMON_WORDS.values() for w in own})]
    counts = _let(F.filter("codes", lambda c: c.isin(common)), lambda hits: F.concat(
        F.transform(F.array(*common), lambda c: F.size(F.filter(hits, lambda x: x == c))), F.array(F.size(hits))))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = out.select("doc_id", "lang", "classes", F.size("codes").alias("n_words"), counts.alias("counts"), lines.alias("lines"),
                     repeated_window_words(F.col("codes")).alias("n_repeat_words"), F.char_length("text").alias("n_chars"))
    return out.select(
        "doc_id", "lang", F.col("n_words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("classes")[_SPACES]).cast("long").alias("word_chars"),
        F.col("classes")[_SYMBOLS].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words").cast("long").alias("n_repeat_words"), "classes",
        F.transform("counts", lambda c, i: F.when(i < len(common), c).otherwise(F.col("n_words") - c)).alias("common"))


def language_references(features: DataFrame, min_documents: int = 20) -> DataFrame:
    """One row with an array of (lang, classes, common, no_words), one for each language.

    classes and common are its mean histograms, no_words is how far a text without any
    common word is from it: null if the language hardly uses the listed words, so that
    they tell nothing about its texts.  Languages with fewer documents are left out, so a
    stray label sets no reference.
    """
    sizes = (len(CHARACTER_CLASSES) + 1, len({w for own in COMMON_WORDS.values() for w in own}) + 1)
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, n in zip(("classes", "common"), sizes) for i in range(n)]
    by_language = (features.where("lang is not null").groupBy("lang").agg(F.count("*").alias("documents"), *sums)
                   .where(F.col("documents") >= min_documents))
    shares = [_shares(F.array(*[f"{name}{i}" for i in range(n)])).alias(name) for name, n in zip(("classes", "common"), sizes)]
    none = F.array(*[F.lit(0.0)] * (sizes[1] - 1), F.lit(1.0))
    no_words = F.when(F.col("common")[sizes[1] - 1] <= 0.95, jensen_shannon(none, F.col("common"))).alias("no_words")
    return by_language.select("lang", *shares).select(F.struct("lang", "classes", "common", no_words).alias("r")).agg(F.collect_list("r").alias("references"))


def _shares(counts: Column) -> Column:
    return _let(counts, lambda c: _let(F.aggregate(c, F.lit(0.0), lambda a, x: a + x),
                                       lambda total: F.transform(c, lambda x: x / F.greatest(total, F.lit(1.0)))))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two distributions given as arrays."""
    def part(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame, max_class_distance: float = 0.25, max_word_share: float = 0.95,
                  min_chars: int = 300, min_words: int = 60) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, ...).

    A document fails the base rules with under 20 words or with over 30 % of its words in
    repeated 8-word windows.  Otherwise it is kept if, for at least one language, both
    distances are within their limits: ``max_class_distance``, and ``max_word_share`` of
    the distance that a text without any common word has.  The class distance counts from
    ``min_chars`` characters in words on, the word distance from ``min_words`` words on and
    only for languages that use the listed words.  Texts labelled with a language that has
    too few documents for a reference are judged by the base rules alone: the references of
    other languages say nothing about them.  Null texts count as empty and fail.  Repeated
    rows are judged each; without any labelled language only the base rules hold.
    """
    features = cut_lineage(document_features(docs))
    references = cut_lineage(language_references(features))
    features = features.withColumns({"class_shares": _shares(F.col("classes")), "word_shares": _shares(F.col("common")),
                                     "references": references.scalar()})
    distances = F.transform("references", lambda r: F.struct(
        jensen_shannon(F.col("class_shares"), r["classes"]).alias("classes"),
        jensen_shannon(F.col("word_shares"), r["common"]).alias("words"), r["no_words"].alias("no_words")))
    # The nearest language is the one that exceeds its limits least.
    excess = F.transform(distances, lambda d: F.struct(
        F.greatest(F.when(F.col("word_chars") >= min_chars, d["classes"] / max_class_distance).otherwise(0.0),
                   F.when((F.col("n_words") >= min_words) & d["no_words"].isNotNull(),
                          d["words"] / (d["no_words"] * max_word_share)).otherwise(0.0)).alias("excess"),
        d["classes"].alias("classes"), d["words"].alias("words")))
    measured = F.col("lang").isNull() | F.exists("references", lambda r: r["lang"] == F.col("lang"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = features.withColumns({"nearest": F.when(measured, F.array_min(excess)), "base_failed": failed})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.coalesce(F.col("nearest.excess"), F.lit(0.0)) <= 1)).alias("kept"),
        F.col("nearest.classes").alias("class_distance"), F.col("nearest.words").alias("word_distance"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdict of every document of the corpus."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"))
