"""Property tests over generated daily tables, and the part-of-speech gates."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailpulse.operators import extraction as X
from retailpulse.operators import trends as TR
from retailpulse.schemas import MENTIONS_DAILY, RAW_COMMENTS, SYMBOLS
from retailpulse.sources.tables import symbol_universe

AS_OF = "2021-03-01 00:00:00"
DAYS = [dt.date(2021, 2, 10) + dt.timedelta(days=i) for i in range(20)]
row = st.tuples(st.sampled_from(DAYS), st.sampled_from(["AA", "BB", "cc ", "DD"]),
                st.one_of(st.none(), st.integers(0, 40).map(str), st.sampled_from(["", "3.0", " 7 "])),
                st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.integers(0, 5)))


def _frame(spark, rows):
    data = [(f"{d} 00:00:00.0000000", p, "1", None, None, None, None, None, None, None, None, None, t, put, call, 0, 0)
            for d, t, p, put, call in rows]
    return spark.createDataFrame(data, MENTIONS_DAILY)


def _two_scans(rows):
    """Current and prior week summed separately, then joined (the plain way)."""
    t = dt.datetime(2021, 2, 22)
    cur, prior = defaultdict(list), defaultdict(list)
    for d, tk, p, put, call in rows:
        key = tk.upper().rstrip()
        p = int(p.strip()) if p is not None and p.strip().lstrip("+-").isdigit() else None
        when = dt.datetime(d.year, d.month, d.day)
        if when >= t:
            cur[key].append((p, put, call))
        elif t - dt.timedelta(days=7) <= when < t:
            prior[key].append((p, put, call))

    def s(vals, i):
        xs = [v[i] for v in vals if v[i] is not None]
        return sum(xs) if xs else None

    def wow(c, p):
        if c is None or p in (None, 0):
            return None
        n, d = c - p, p
        q = (200 * abs(n) + abs(d)) // (2 * abs(d))
        return (1 if n * d > 0 else -1 if n * d < 0 else 0) * q / 100.0
    out = set()
    for k, vals in cur.items():
        pv = prior.get(k, [])
        c = [s(vals, i) for i in range(3)]
        p = [s(pv, i) for i in range(3)] if pv else [None] * 3
        out.add((k, c[0], wow(c[0], p[0]), c[1], wow(c[1], p[1]), c[2], wow(c[2], p[2])))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40))
def test_fused_change_equals_two_scans_and_ignores_partitioning(spark, rows):
    d = _frame(spark, rows)
    cols = ["ticker", "post_count", "wow_post_count_change", "put_count", "wow_put_count_change", "call_count",
            "wow_call_count_change"]
    one = {tuple(r) for r in TR.weekly_mention_change(d.coalesce(1), AS_OF).select(*cols).collect()}
    many = {tuple(r) for r in TR.weekly_mention_change(d.repartition(7), AS_OF).select(*cols).collect()}
    assert one == many == _two_scans(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_growth_segments_are_disjoint(spark, rows):
    si = spark.createDataFrame([], "bbg string, sedol string, description string, utilization_band string, "
                                   "demand_1d double, demand_1w double, demand_1m double, demand_3m double, "
                                   "demand_ytd double")
    g = TR.growth_movers(_frame(spark, rows), si, AS_OF, k=3, min_posts=1).collect()
    tickers = [r.ticker for r in g]
    assert len(tickers) == len(set(tickers))
    for seg in ("new", "rising", "falling"):
        ranks = sorted(r.segment_rank for r in g if r.segment == seg)
        assert ranks == list(range(1, len(ranks) + 1))


def _comments(spark, texts):
    return spark.createDataFrame([(f"t1_{i}", str(i), "t3_p", t, "u", None, 1, 0, 1, 1.6e9, "/p", "t")
                                  for i, t in enumerate(texts)], RAW_COMMENTS)


def test_noun_gate_and_custom_tagger(spark):
    # made-up comments; IT and A are listed symbols that are also common words
    raw = _comments(spark, ["IT is up, buying GME calls", "A GME put", "AMC to the moon"])
    uni = symbol_universe(spark.createDataFrame([(s, "x", "y") for s in ["IT", "A", "GME", "AMC"]], SYMBOLS))
    base = {(r.comment_id, r.ticker) for r in X.ticker_candidates(raw, uni).collect()}
    assert ("0", "IT") in base and ("1", "A") in base
    gated = {(r.comment_id, r.ticker) for r in X.noun_gate(raw, uni, X.lexicon_frame(spark)).collect()}
    assert gated == base - {("0", "IT"), ("1", "A")}
    nouns = X.custom_tagger_mentions(raw, uni, lambda: (lambda words: ["NN"] * len(words)))
    assert {(r.comment_id, r.ticker) for r in nouns.collect()} == base
    verbs = X.custom_tagger_mentions(raw, uni, lambda: (lambda words: ["VB"] * len(words)))
    assert verbs.count() == 0
    lex = X.custom_tagger_mentions(raw, uni, X.lexicon_tagger_factory())
    assert {(r.comment_id, r.ticker) for r in lex.collect()} == gated


PIECES = list("abcXYZé9 0-./:,()$¢'\n\tÉß") + ["📈", "GME", "RH", "9:30", "NYSE:AMC"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_tokens_equal_plain_tokenizer(spark, texts):
    from retailpulse.functions.text import tokens
    from tests.bruteforce import clean_tokens
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.toks) for r in df.select("i", tokens("t").alias("toks")).collect()}
    assert got == {i: clean_tokens(t) for i, t in enumerate(texts)}


def test_inflected_verbs_are_not_nouns(spark):
    forms = {r["word"]: r["pos"] for r in X.with_regular_forms(X.lexicon_frame(spark)).collect()}
    assert {forms[w] for w in ("holds", "holding", "buys", "buying", "selling", "getting", "goes", "sees")} == {"VB"}
    assert forms["going"] == "VBG" and "moon" not in forms  # listed entries stay; unlisted words count as nouns
