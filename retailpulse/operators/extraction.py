"""Ticker and trading-intent extraction from comment text.

Pipeline per comment row (all built-in expressions, no Python per row):

1. context = parent body + ' ' + body, each cut to 1,000 characters and stripped;
2. tokens = regex word tokens, cleaned (':' prefix, parentheses, empties);
3. every token becomes a struct (pos, token, three lower-cased neighbours) with
   ``transform`` *before* exploding, so a long comment never copies its whole
   token array onto every exploded row (that would be quadratic in length);
4. tokens are matched against the symbol listing with a size-checked broadcast
   hash join (case-sensitive), plus per-symbol context rules (RH);
5. the action is the first keyword (put, call, pump, dump) found as a substring
   of the token after, before, or two before the ticker.

Exact repeated rows are dropped first; a re-fetched comment whose score changed
is a different row and is processed as its own comment row.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.functions.text import cut, strip_ws, tokens
from retailpulse.functions.times import comment_time, day_text
from retailpulse.operators.comments import (BODY_CHARS, RAW_COLUMNS, best_row_per_name,
                                            normalize_comments, with_parent)
from retailpulse.session import bounded_broadcast, cut_lineage, spread

# Trading intents, in the order they are tried.
ACTION_KEYWORDS = ["put", "call", "pump", "dump"]

# Symbols that are also common words and need a cue in the text: (symbol, cue, ignore case).
# RH (Restoration Hardware) counts only with its company name or a price sign nearby.
CONTEXT_RULES = [("RH", "restoration hardware", True), ("RH", "$", False), ("RH", "¢", False)]

# Part-of-speech tags that may name a ticker.
NOUN_TAGS = ["NN", "NNS", "NNP", "NNPS"]


def comment_rows(raw: DataFrame, parents_raw: DataFrame | None = None, dedup: bool = True) -> DataFrame:
    """Comment rows ready for extraction: raw rows with name and body.

    Adds row_key (a 64-bit hash of the whole row; together with comment_id it
    tells apart re-fetched rows of one id), the context text, and created
    (stored wall time).  Bodies are cut where they are read, so no shuffle carries
    a whole one.  With dedup=True exact repeated rows are dropped here;
    candidate-level callers pass dedup=False and drop repeats on the far smaller
    candidate rows instead.  Parents are looked up in parents_raw (default: raw
    itself), e.g. the landed store for a stream batch.  The parent is the best row
    of its name, chosen before its body is looked at: if that row has none, the
    context is the comment's own text.
    """
    rows = raw.where(F.col("name").isNotNull() & F.col("body").isNotNull()).select(
        row_key().alias("row_key"), F.col("id").alias("comment_id"), F.col("author").alias("comment_author"),
        comment_time("created_utc").alias("created"), "parent_id", cut("body", BODY_CHARS).alias("body"))
    rows = spread(rows)
    if dedup:
        rows = rows.dropDuplicates(["comment_id", "row_key"])
    src = (raw if parents_raw is None else parents_raw).select("name", "id", "score", "ups", cut("body", BODY_CHARS).alias("body"))
    j = with_parent(rows, best_row_per_name(src, ["body"]), ["body"])
    context = F.concat_ws(" ", strip_ws("p_body"), strip_ws("body"))
    return j.select("row_key", "comment_id", "comment_author", "created", context.alias("context"))


def row_key() -> Column:
    """64-bit hash of a whole raw comment row (NULLs included)."""
    return F.xxhash64(*[F.col(c) for c in RAW_COLUMNS])


def _rule_symbols(rules) -> list[str]:
    return sorted({r[0] for r in rules})


def _rule_allowed(context: Column, rules) -> Column:
    """Array of ruled symbols whose cue appears in the context."""
    conds = {}
    for sym, cue, nocase in rules:
        hit = F.lower(context).contains(cue.lower()) if nocase else context.contains(cue)
        conds[sym] = hit if sym not in conds else (conds[sym] | hit)
    return F.array_compact(F.array(*[F.when(c, F.lit(s)) for s, c in sorted(conds.items())]))


def token_rows(rows: DataFrame, with_neighbours: bool = True, keep=None) -> DataFrame:
    """One row per comment row and cleaned token, with pos and lower-cased neighbours.

    The token array is computed once as a column; the neighbour lookups inside
    ``transform`` then index that column instead of re-tokenizing per element.
    keep, when given, is a predicate on the token struct applied before the
    explode (positions and neighbours are already fixed), so tokens that cannot
    matter never become rows.
    """
    rows, structs = _token_structs(rows, with_neighbours, keep)
    extra = [c for c in ["rule_ok"] if c in rows.columns]
    ex = rows.select("row_key", "comment_id", "comment_author", "created", *extra,
                     F.explode(structs).alias("t"))
    return ex.select("row_key", "comment_id", "comment_author", "created", *extra, "t.*")


def _token_structs(rows: DataFrame, with_neighbours: bool, keep) -> tuple[DataFrame, Column]:
    """rows with the columns that tokens are read from, and the array of token structs over them."""
    rows = rows.withColumn("toks", tokens("context"))
    if with_neighbours:
        rows = rows.withColumn("low", F.transform("toks", F.lower))
    low = F.col("low")

    def entry(t, i):
        fields = [i.alias("pos"), t.alias("token")]
        if with_neighbours:
            fields += [F.get(low, i + 1).alias("n1"), F.get(low, i - 1).alias("m1"),
                       F.get(low, i - 2).alias("m2")]
        return F.struct(*fields)
    structs = F.transform("toks", entry)
    return rows, structs if keep is None else F.filter(structs, keep)


def comment_tokens(raw: DataFrame) -> DataFrame:
    """comment_id, pos, token for every comment row's context (as the matcher sees it)."""
    return token_rows(comment_rows(raw), with_neighbours=False).select(
        "comment_id", F.col("pos").cast("int"), "token")


def _universe_side(universe: DataFrame) -> DataFrame:
    return bounded_broadcast(universe.select(F.col("symbol").alias("u_symbol")))


def could_be_listed(universe: DataFrame):
    """An exact token pre-filter derived from the listing: a token longer than every
    listed symbol, or (when no symbol has lower-case letters) one with lower-case
    letters, cannot equal a listed symbol.  Two numbers are read from the listing."""
    shape = universe.agg(F.max(F.length("symbol")).alias("n"),
                         F.max((F.col("symbol") != F.upper("symbol")).cast("int")).alias("low")).first()
    max_len = shape["n"] or 0
    any_lower = bool(shape["low"])

    def keep(s):
        ok = F.length(s["token"]) <= max_len
        return ok if any_lower else ok & (s["token"] == F.upper(s["token"]))
    return keep


def candidate_rows(raw: DataFrame, universe: DataFrame, rules=CONTEXT_RULES,
                   token_filter: Callable[[DataFrame], DataFrame] | None = None,
                   parents_raw: DataFrame | None = None) -> DataFrame:
    """Token occurrences that name a listed symbol, after the context rules.

    token_filter, when given, runs on the token rows before matching (the noun gate).
    """
    rows = comment_rows(raw, parents_raw, dedup=False).withColumn(
        "rule_ok", _rule_allowed(F.col("context"), rules))
    t = token_rows(rows, keep=could_be_listed(universe))
    if token_filter is not None:
        t = token_filter(t)
    # exact repeated rows give identical candidates: keep one per (comment, row, position)
    return _listed(t, universe, rules).dropDuplicates(["comment_id", "row_key", "pos"])


def _listed(t: DataFrame, universe: DataFrame, rules) -> DataFrame:
    """Rows of t whose token names a listed symbol, after the context rules; the token becomes the ticker."""
    u = _universe_side(universe)
    ruled = _rule_symbols(rules)
    m = t.join(u, t["token"] == u["u_symbol"], "inner").drop("u_symbol")
    if ruled:
        m = m.where(~F.col("token").isin(*ruled) | F.array_contains("rule_ok", F.col("token")))
    return m.withColumnRenamed("token", "ticker").drop("rule_ok")


def with_possible_tickers(records: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """Comment records with `possible`, the tokens of their context that may name a listed symbol, and `rule_ok`.

    The context is that of ``comment_rows``: the parent's body, which the record holds, and its own.
    """
    context = F.concat_ws(" ", strip_ws("submission_body"), strip_ws("comment_body"))
    rows = records.withColumn("context", context).withColumn("rule_ok", _rule_allowed(F.col("context"), rules))
    rows, structs = _token_structs(rows, True, could_be_listed(universe))
    return rows.withColumn("possible", structs).drop("context", "toks", "low")


def candidates_of_records(records: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """``candidate_rows`` of records from ``with_possible_tickers``."""
    t = records.select("row_key", "comment_id", "comment_author", F.col("created_utc").alias("created"), "rule_ok", F.explode("possible").alias("t"))
    t = t.select("row_key", "comment_id", "comment_author", "created", "rule_ok", "t.*")
    return _listed(t, universe, rules).dropDuplicates(["comment_id", "row_key", "pos"])


def mentions_of_records(records: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """Mention records, one per record and distinct ticker, of records from ``with_possible_tickers``.

    Tickers are made distinct within their record, so no text is shuffled.
    """
    t = records.withColumn("token", F.explode(F.array_distinct(F.col("possible.token")))).drop("possible")
    return _listed(t, universe, rules)


def action_of(n1="n1", m1="m1", m2="m2", keywords=ACTION_KEYWORDS) -> Column:
    """First keyword held (as a substring) by the token after, before or two before."""
    out = F.lit(None).cast("string")
    for kw in reversed(keywords):
        hit = F.lit(False)
        for c in (n1, m1, m2):
            hit = hit | F.coalesce(F.col(c).contains(kw), F.lit(False))
        out = F.when(hit, F.lit(kw)).otherwise(out)
    return out


def ticker_candidates(raw: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """comment_id, pos, ticker for every listed-symbol token (a ticker twice gives two rows)."""
    return candidate_rows(raw, universe, rules).select("comment_id", F.col("pos").cast("int"), "ticker")


def ticker_actions(raw: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """Every ticker occurrence with its trading intent (put, call, pump, dump or null)."""
    c = candidate_rows(raw, universe, rules)
    return c.select("comment_id", F.col("pos").cast("int"), "ticker", action_of().alias("action"))


def mentions_from_candidates(cands: DataFrame) -> DataFrame:
    """One row per comment row and distinct ticker."""
    return (cands.select("row_key", "comment_id", "ticker", F.col("created").alias("created_utc"),
                         "comment_author")
                 .dropDuplicates(["comment_id", "row_key", "ticker"]).drop("row_key"))


def comment_mentions(raw: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """One mention row per comment row and distinct ticker, with the parent text as context."""
    return mentions_from_candidates(candidate_rows(raw, universe, rules)).select(
        "comment_id", "ticker", "created_utc", "comment_author")


def mention_records(raw: DataFrame, universe: DataFrame, parents_raw: DataFrame | None = None,
                    candidates: DataFrame | None = None) -> DataFrame:
    """Stored mention rows: the 18-field comment record plus ticker, one per comment row and ticker.

    Only rows that mention a ticker are deduplicated and normalized.  candidates,
    when given, are the already computed ticker occurrences of raw.
    """
    cands = candidates if candidates is not None else candidate_rows(raw, universe, parents_raw=parents_raw)
    pairs = cands.select("comment_id", "row_key", "ticker").distinct()
    keyed = raw.where(F.col("name").isNotNull() & F.col("body").isNotNull()).withColumn("row_key", row_key())
    hit = keyed.join(pairs.select(F.col("comment_id").alias("id"), "row_key").distinct(),
                     ["id", "row_key"], "left_semi").dropDuplicates()
    records = normalize_comments(hit, keep=["row_key"],
                                 parents_raw=raw if parents_raw is None else parents_raw)
    return records.join(pairs, ["comment_id", "row_key"]).drop("row_key")


def counts_from_candidates(cands: DataFrame) -> DataFrame:
    """Per (publish_date, ticker): how many occurrences carry each action (zeros included)."""
    a = cands.withColumn("action", action_of())
    return (a.groupBy(F.to_date("created").alias("publish_date"), "ticker")
             .agg(*[F.count_if(F.col("action") == kw).alias(kw) for kw in ACTION_KEYWORDS]))


def action_counts(raw: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """Daily put, call, pump and dump occurrence counts per ticker, as wide rows."""
    return counts_from_candidates(candidate_rows(raw, universe, rules))


def comment_ticker_sets(raw: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """Per comment id with a candidate: sorted distinct tickers and the same list as JSON."""
    c = ticker_candidates(raw, universe, rules).select("comment_id", "ticker").distinct()
    g = c.groupBy("comment_id").agg(F.array_sort(F.collect_list("ticker")).alias("tickers"))
    return g.select("comment_id", "tickers", F.to_json("tickers").alias("ticker_json"))


def first_ticker(raw: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """For comments without a ticker candidate: the first listed token (no context rule).

    One pass: the tokens that could be listed are looked up in the (broadcast)
    listing, then one aggregate per comment id tells whether any token is a
    candidate and which listed token comes first.  Every comment with tokens
    keeps at least one row (explode_outer), so comments without a listed token
    still appear, with a null ticker.  A comment's rows sit in one partition, so
    the map-side partial aggregate leaves about one row per comment to shuffle.
    """
    rows = comment_rows(raw).withColumn("rule_ok", _rule_allowed(F.col("context"), rules))
    rows = rows.withColumn("toks", tokens("context")).where(F.size("toks") > 0)
    keep = could_be_listed(universe)
    entries = F.filter(F.transform("toks", lambda t, i: F.struct(i.alias("pos"), t.alias("token"))), keep)
    t = rows.select("comment_id", "rule_ok", F.explode_outer(entries).alias("e")).select(
        "comment_id", "rule_ok", "e.pos", "e.token")
    u = _universe_side(universe)
    j = t.join(u, t["token"] == u["u_symbol"], "left")
    listed = F.col("u_symbol").isNotNull()
    ruled = _rule_symbols(rules)
    cand = listed & (~F.col("token").isin(*ruled) | F.array_contains("rule_ok", F.col("token"))) if ruled else listed
    g = j.groupBy("comment_id").agg(F.max(cand).alias("has_candidate"),
                                    F.min(F.when(listed, F.struct("pos", "token"))).alias("f"))
    return g.where(~F.col("has_candidate")).select("comment_id", F.col("f.token").alias("ticker"))


def daily_mention_counts(mentions: DataFrame) -> DataFrame:
    """Per day and ticker (as stored): distinct comments and distinct non-null authors."""
    return (mentions.groupBy(F.to_date("created_utc").alias("day"), "ticker")
                    .agg(F.count_distinct("comment_id").alias("post_count"),
                         F.count_distinct("comment_author").alias("author_count")))


def approx_daily_authors(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct authors per day and ticker (HyperLogLog++, fixed memory per group)."""
    return (mentions.groupBy(F.to_date("created_utc").alias("day"), "ticker")
                    .agg(F.approx_count_distinct("comment_author", rsd).alias("author_count")))


def trending_tickers_approx(mentions: DataFrame, k: int = 20, rsd: float = 0.01) -> DataFrame:
    """Per day, the k tickers with the most distinct comments, estimated with fixed-size sketches.

    The per-day top-k uses row_number <= k, which Spark turns into a partial
    group limit before the shuffle, so a day's candidates are cut on each mapper.
    """
    from pyspark.sql import Window
    est = (mentions.groupBy(F.to_date("created_utc").alias("day"), "ticker")
                   .agg(F.approx_count_distinct("comment_id", rsd).alias("est_count")))
    w = Window.partitionBy("day").orderBy(F.col("est_count").desc(), F.col("ticker").asc())
    return (est.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("day", F.col("rank").cast("int"), "ticker", "est_count"))


def daily_mentions_build(raw: DataFrame, universe: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """The daily mention table the weekly reports read, built from raw comments.

    Per (day, ticker): distinct comments and non-null authors among the mentions,
    and how many ticker occurrences carry each action (0 when none).  All of it is
    one aggregation over the candidate occurrences, so the comments are tokenized
    once.
    """
    return daily_from_candidates(candidate_rows(raw, universe, rules))


def daily_from_candidates(cands: DataFrame) -> DataFrame:
    """Daily mention rows of ticker occurrences."""
    cands = cands.withColumn("action", action_of())
    g = cands.groupBy(F.to_date("created").alias("day"), "ticker").agg(
        F.count_distinct("comment_id").alias("post_count"),
        F.count_distinct("comment_author").alias("author_count"),
        *[F.count_if(F.col("action") == kw).alias(kw) for kw in ACTION_KEYWORDS])
    return g.select(day_text("day").alias("stock_match_date"), "ticker", "post_count", "author_count",
                    *[F.col(kw).cast("long") for kw in ACTION_KEYWORDS])


# ---------------------------------------------------------------- part-of-speech gate

# Closed-class English words (and a few frequent verbs/adjectives) that are never
# nouns; with their tag.  Words not listed count as nouns.  Listed in plain order.
DEFAULT_LEXICON = [
    ("a", "a", "DT"), ("an", "an", "DT"), ("the", "the", "DT"), ("this", "this", "DT"),
    ("that", "that", "DT"), ("these", "these", "DT"), ("those", "those", "DT"),
    ("all", "all", "DT"), ("any", "any", "DT"), ("some", "some", "DT"), ("no", "no", "DT"),
    ("every", "every", "DT"), ("each", "each", "DT"),
    ("i", "i", "PRP"), ("me", "me", "PRP"), ("my", "my", "PRP$"), ("we", "we", "PRP"),
    ("us", "us", "PRP"), ("our", "our", "PRP$"), ("you", "you", "PRP"), ("your", "your", "PRP$"),
    ("he", "he", "PRP"), ("him", "him", "PRP"), ("his", "his", "PRP$"), ("she", "she", "PRP"),
    ("her", "her", "PRP$"), ("it", "it", "PRP"), ("its", "its", "PRP$"), ("they", "they", "PRP"),
    ("them", "them", "PRP"), ("their", "their", "PRP$"),
    ("on", "on", "IN"), ("in", "in", "IN"), ("at", "at", "IN"), ("of", "of", "IN"),
    ("for", "for", "IN"), ("to", "to", "TO"), ("from", "from", "IN"), ("by", "by", "IN"),
    ("with", "with", "IN"), ("about", "about", "IN"), ("into", "into", "IN"), ("over", "over", "IN"),
    ("under", "under", "IN"), ("up", "up", "RP"), ("out", "out", "RP"), ("off", "off", "RP"),
    ("and", "and", "CC"), ("or", "or", "CC"), ("but", "but", "CC"), ("so", "so", "RB"),
    ("if", "if", "IN"), ("then", "then", "RB"), ("than", "than", "IN"), ("because", "because", "IN"),
    ("is", "be", "VBZ"), ("are", "be", "VBP"), ("was", "be", "VBD"), ("were", "be", "VBD"),
    ("be", "be", "VB"), ("been", "be", "VBN"), ("am", "be", "VBP"), ("do", "do", "VBP"),
    ("does", "do", "VBZ"), ("did", "do", "VBD"), ("have", "have", "VBP"), ("has", "have", "VBZ"),
    ("had", "have", "VBD"), ("will", "will", "MD"), ("would", "would", "MD"), ("can", "can", "MD"),
    ("could", "could", "MD"), ("should", "should", "MD"), ("may", "may", "MD"), ("might", "might", "MD"),
    ("must", "must", "MD"), ("not", "not", "RB"), ("very", "very", "RB"), ("just", "just", "RB"),
    ("now", "now", "RB"), ("here", "here", "RB"), ("there", "there", "RB"), ("also", "also", "RB"),
    ("too", "too", "RB"), ("again", "again", "RB"), ("still", "still", "RB"), ("ever", "ever", "RB"),
    ("never", "never", "RB"), ("what", "what", "WP"), ("who", "who", "WP"), ("which", "which", "WDT"),
    ("when", "when", "WRB"), ("where", "where", "WRB"), ("why", "why", "WRB"), ("how", "how", "WRB"),
    ("go", "go", "VB"), ("going", "go", "VBG"), ("get", "get", "VB"), ("got", "get", "VBD"),
    ("buy", "buy", "VB"), ("bought", "buy", "VBD"), ("sell", "sell", "VB"), ("sold", "sell", "VBD"),
    ("hold", "hold", "VB"), ("think", "think", "VBP"), ("know", "know", "VBP"), ("see", "see", "VB"),
    ("big", "big", "JJ"), ("new", "new", "JJ"), ("good", "good", "JJ"), ("long", "long", "JJ"),
    ("short", "short", "JJ"), ("more", "more", "JJR"), ("less", "less", "JJR"), ("most", "most", "JJS"),
    ("one", "one", "CD"), ("two", "two", "CD"),
]


def lexicon_frame(spark, entries: Iterable[tuple[str, str, str]] = DEFAULT_LEXICON) -> DataFrame:
    """A (word, lemma, pos) lexicon as a DataFrame (for the noun gate's broadcast join)."""
    return spark.createDataFrame(list(entries), "word string, lemma string, pos string")


def with_regular_forms(lexicon: DataFrame) -> DataFrame:
    """The lexicon plus -s, -ed and -ing forms of its verbs that it does not list itself."""
    verb = F.col("lemma")
    stem = F.regexp_replace(verb, "e$", "")
    third = F.when(verb.rlike("[^aeiou]y$"), F.regexp_replace(verb, "y$", "ies")) \
             .when(verb.rlike("(s|x|z|ch|sh|o)$"), F.concat(verb, F.lit("es"))).otherwise(F.concat(verb, F.lit("s")))
    past = F.when(verb.rlike("[^aeiou]y$"), F.regexp_replace(verb, "y$", "ied")).otherwise(F.concat(stem, F.lit("ed")))
    # a single vowel before the last consonant doubles that consonant: get, getting
    doubled = F.when(verb.rlike("^[^aeiou]*[aeiou][^aeiouwxy]$"), F.concat(verb, F.right(verb, F.lit(1)))).otherwise(stem)
    forms = F.array(third, past, F.concat(stem, F.lit("ing")), F.concat(doubled, F.lit("ed")), F.concat(doubled, F.lit("ing")))
    regular = (lexicon.where(F.col("pos").startswith("VB") & (F.col("word") == verb))
               .select(F.explode(forms).alias("word"), "lemma", "pos").dropDuplicates(["word"]))
    return lexicon.unionByName(regular.join(lexicon.select("word"), "word", "left_anti"))


def noun_gate_filter(lexicon: DataFrame, noun_tags=NOUN_TAGS) -> Callable[[DataFrame], DataFrame]:
    """Token filter: keep tokens whose lower-cased word is unknown or tagged as a noun.

    The lexicon and the regular forms of its verbs are joined by a size-checked
    broadcast on the lower-cased token, so an inflected verb is read as its lemma.
    """
    lex = bounded_broadcast(with_regular_forms(lexicon).select(F.col("word").alias("lx_word"), F.col("pos").alias("lx_pos")))

    def apply(t: DataFrame) -> DataFrame:
        j = t.join(lex, F.lower(t["token"]) == lex["lx_word"], "left")
        return j.where(F.col("lx_pos").isNull() | F.col("lx_pos").isin(*noun_tags)).drop("lx_word", "lx_pos")
    return apply


def noun_gate(raw: DataFrame, universe: DataFrame, lexicon: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """Ticker candidates whose token is tagged as a noun (unknown words count as nouns)."""
    c = candidate_rows(raw, universe, rules, token_filter=noun_gate_filter(lexicon))
    return c.select("comment_id", F.col("pos").cast("int"), "ticker", action_of().alias("action"))


# ---------------------------------------------------------------- caller-supplied tagger

def lexicon_tagger_factory(entries: Iterable[tuple[str, str, str]] = DEFAULT_LEXICON):
    """A tagger factory: returns a function from lower-cased tokens to tags (unknown -> NN)."""
    table = {w: p for w, _, p in entries}

    def make():
        return lambda words: [table.get(w, "NN") for w in words]
    return make


def tag_tokens(rows: DataFrame, tagger_factory, tokens_col: str = "tokens",
               tags_col: str = "tags") -> DataFrame:
    """Run a caller's tagger over token arrays, one model per partition (Arrow batches).

    tagger_factory() is called once per partition and must return a function
    mapping a list of lower-cased tokens to a list of tags of the same length.
    """
    schema = T.StructType(rows.schema.fields + [T.StructField(tags_col, T.ArrayType(T.StringType()))])

    def run(batches):
        tagger = tagger_factory()
        for pdf in batches:
            pdf[tags_col] = [list(tagger([str(w).lower() for w in toks])) if toks is not None else None
                             for toks in pdf[tokens_col]]
            yield pdf
    return rows.mapInPandas(run, schema)


def custom_tagger_mentions(raw: DataFrame, universe: DataFrame, tagger_factory,
                           noun_tags=NOUN_TAGS, rules=CONTEXT_RULES) -> DataFrame:
    """Mentions whose ticker token the caller's tagger marks as a noun.

    Output has the comment_mentions columns plus the tagged action.
    """
    rows = comment_rows(raw).withColumn("rule_ok", _rule_allowed(F.col("context"), rules))
    rows = rows.withColumn("tokens", tokens("context"))
    tagged = tag_tokens(rows.select("row_key", "comment_id", "comment_author", "created", "rule_ok",
                                    "tokens"), tagger_factory)
    toks = F.col("tokens")
    entry = F.transform(toks, lambda t, i: F.struct(
        i.alias("pos"), t.alias("token"), F.get(F.col("tags"), i).alias("tag"),
        F.lower(F.get(toks, i + 1)).alias("n1"), F.lower(F.get(toks, i - 1)).alias("m1"),
        F.lower(F.get(toks, i - 2)).alias("m2")))
    t = tagged.select("row_key", "comment_id", "comment_author", "created", "rule_ok",
                      F.explode(entry).alias("t")).select(
        "row_key", "comment_id", "comment_author", "created", "rule_ok", "t.*")
    t = t.where(F.col("tag").isin(*noun_tags))
    u = _universe_side(universe)
    m = t.join(u, t["token"] == u["u_symbol"], "inner").drop("u_symbol")
    ruled = _rule_symbols(rules)
    if ruled:
        m = m.where(~F.col("token").isin(*ruled) | F.array_contains("rule_ok", F.col("token")))
    m = m.withColumnRenamed("token", "ticker").withColumn("action", action_of())
    return (m.select("row_key", "comment_id", "ticker", F.col("created").alias("created_utc"),
                     "comment_author", "action")
             .dropDuplicates(["comment_id", "row_key", "ticker"]).drop("row_key"))


# ---------------------------------------------------------------- sentiment

# Forum words that signal a bullish (+1) or bearish (-1) mood.  Our own short list.
SENTIMENT_WORDS = [
    ("moon", 1), ("rocket", 1), ("tendies", 1), ("bull", 1), ("bullish", 1), ("green", 1),
    ("gain", 1), ("gains", 1), ("rally", 1), ("squeeze", 1), ("printer", 1), ("diamond", 1),
    ("upgrade", 1), ("beat", 1), ("buy", 1), ("long", 1), ("up", 1), ("love", 1),
    ("crash", -1), ("dump", -1), ("dumping", -1), ("bear", -1), ("bearish", -1), ("red", -1),
    ("loss", -1), ("losses", -1), ("downgrade", -1), ("dip", -1), ("drop", -1), ("sell", -1),
    ("short", -1), ("down", -1), ("bag", -1), ("bagholder", -1), ("halted", -1), ("fear", -1),
]


def text_sentiment(text, words=SENTIMENT_WORDS) -> Column:
    """(positive - negative) / (positive + negative) over a text's words; null when none is scored.

    Word scores are a literal map of a few dozen words, looked up with built-in
    higher-order functions, so scoring stays in the JVM.
    """
    score_map = F.create_map(*[x for w, s in words for x in (F.lit(w), F.lit(s))])
    scored = F.filter(F.transform(tokens(F.lower(text)), lambda t: F.try_element_at(score_map, t)), lambda s: s.isNotNull())
    # the array of one element names the scored words, so they are found once
    return F.transform(F.array(scored), lambda s: F.when(F.size(s) > 0, F.aggregate(s, F.lit(0), lambda a, b: a + b) / F.size(s)))[0]


def mention_sentiment_score(mentions: DataFrame, words=SENTIMENT_WORDS) -> DataFrame:
    """Average comment sentiment per day and ticker, over distinct comments with a score."""
    scored = mentions.select("comment_id", "ticker", "created_utc", text_sentiment("comment_body", words).alias("sentiment"))
    return (scored.dropDuplicates(["comment_id", "ticker"]).groupBy(F.to_date("created_utc").alias("day"), "ticker")
             .agg(F.round(F.avg("sentiment"), 4).alias("avg_sentiment_score"),
                  F.count("sentiment").alias("scored_comments")))


def daily_mentions_with_sentiment(raw: DataFrame, universe: DataFrame, parents_raw: DataFrame, rules=CONTEXT_RULES) -> DataFrame:
    """daily_mentions_build with avg_sentiment_score, the mean over the day's distinct comments on the ticker.

    A comment is scored by its own text and counts as 0 if no word of it is scored.
    """
    cands = cut_lineage(candidate_rows(raw, universe, rules, parents_raw=parents_raw))
    score = F.coalesce(text_sentiment(cut("body", BODY_CHARS)), F.lit(0.0))
    scores = raw.where(F.col("name").isNotNull() & F.col("body").isNotNull()).select(
        F.col("id").alias("comment_id"), row_key().alias("row_key"), score.alias("score")).distinct()
    by_comment = (cands.select("comment_id", "row_key", "ticker", day_text(F.to_date("created")).alias("stock_match_date")).distinct()
                  .join(scores, ["comment_id", "row_key"]).groupBy("stock_match_date", "ticker", "comment_id").agg(F.avg("score").alias("score")))
    mean = by_comment.groupBy("stock_match_date", "ticker").agg(F.avg("score").alias("avg_sentiment_score"))
    return daily_from_candidates(cands).join(mean, ["stock_match_date", "ticker"])
