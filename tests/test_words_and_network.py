"""Key terms, ambiguous symbols and author influence against plain counts."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from retailpulse.operators.network import author_influence
from retailpulse.operators.topics import comment_topics
from retailpulse.operators.words import ambiguous_symbols, ticker_key_terms
from retailpulse.sources.tables import read_table, symbol_universe
from tests.bruteforce import clean_tokens
from tests.support import data_root


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_uses(rows, listed):
    """(symbol, ticker uses, word uses, cash uses, comments, word share) of every listed symbol."""
    by_fold, counts = defaultdict(list), {s: [0, 0, 0, set()] for s in listed}
    for symbol in listed:
        by_fold[fold(symbol)].append(symbol)
    for row in {tuple(r): r for r in rows if r["name"] is not None and r["body"] is not None}.values():
        before = None
        for token in clean_tokens(row["body"]):
            for symbol in by_fold.get(fold(token), ()):
                counts[symbol][symbol != token] += 1
                if symbol == token:
                    counts[symbol][2] += before == "$"
                    counts[symbol][3].add(row["id"])
            before = token
    return {(s, a, w, c, len(ids), w / (a + w) if a + w else None) for s, (a, w, c, ids) in counts.items()}


def test_ambiguous_symbols_match_a_plain_count(spark):
    root = data_root("odd")
    raw, universe = read_table(spark, root, "raw_comments"), symbol_universe(read_table(spark, root, "symbols"))
    want = plain_uses(raw.collect(), [r.symbol for r in universe.collect()])
    assert {tuple(r) for r in ambiguous_symbols(raw, universe).collect()} == want
    assert any(uses == words == 0 for _, uses, words, *_ in want) and any(cash for _, _, _, cash, *_ in want)


def test_key_terms_of_made_up_comments(spark):
    rows = [("A", "1", "Moon, moon! caf\u00e9 cafe"), ("A", "1", "Moon, moon! caf\u00e9 cafe"), ("A", "1", "edited"), ("A", "2", "moon THE"),
            ("B", "2", "moon THE"), ("B", "3", "the b2b"), ("C", "4", "the")]
    got = ticker_key_terms(spark.createDataFrame(rows, "ticker string, comment_id string, comment_body string"), k=3).collect()
    assert [(r.ticker, r.term_rank, r.word, r.comment_count, r.ticker_count, r.score) for r in sorted(got)] == [
        ("A", 1, "cafe", 1, 1, 1.098612), ("A", 2, "caf\u00e9", 1, 1, 1.098612), ("A", 3, "edited", 1, 1, 1.098612),
        ("B", 1, "b", 1, 1, 1.098612), ("B", 2, "moon", 1, 2, 0.405465)]


def plain_influence(answers, authors, damping=0.85):
    """answers: Counter of (author, replied to); solved as a system of linear equations."""
    place, n = {a: i for i, a in enumerate(authors)}, len(authors)
    step = np.full((n, n), 1 / n)  # from column to row
    for author in {a for a, _ in answers}:
        step[:, place[author]] = 0
    for (author, other), count in answers.items():
        step[place[other], place[author]] += count / sum(c for (a, _), c in answers.items() if a == author)
    return dict(zip(authors, np.linalg.solve(np.eye(n) - damping * step, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("shape", ["odd", "chain", "circle", "star"])
def test_author_influence_solves_the_equations(spark, shape):
    if shape == "odd":
        raw = read_table(spark, data_root("odd"), "raw_comments").select("name", "id", "author", "parent_id")
    else:
        answers = {"chain": [(i, i - 1) for i in range(1, 12)], "circle": [(i, (i + 1) % 7) for i in range(7)], "star": [(i, 0) for i in range(1, 30)]}[shape]
        rows = [(f"t1_{i}", str(i), f"u{i}", "t3_x") for i in range(30)] + [(f"t1_r{i}", f"r{i}", f"u{i}", f"t1_{j}") for i, j in answers]
        rows += [rows[-1], ("t1_d", "d", "[deleted]", "t1_0"), ("t1_s", "s", "u0", "t1_0"), (None, "n", None, "t1_0")]
        raw = spark.createDataFrame(rows, "name string, id string, author string, parent_id string")
    known = [r for r in raw.collect() if r.author not in (None, "[deleted]")]
    written = defaultdict(set)
    for r in known:
        written[r.name].add(r.author)
    links = Counter((a, b) for _, a, b in {(r.id, r.author, b) for r in known for b in written.get(r.parent_id, ()) if r.parent_id and b != r.author})
    want = plain_influence(links, sorted({r.author for r in known}))
    got = {r.author: r for r in author_influence(raw).collect()}
    assert set(got) == set(want)
    assert all(got[a].influence == pytest.approx(v, rel=1e-3) for a, v in want.items())
    assert {a: r.reply_count for a, r in got.items()} == {a: sum(c for (_, b), c in links.items() if b == a) for a in want}


def test_topics_of_made_up_comments(spark):
    rng = np.random.default_rng(8)
    themes = [["rocket", "moon", "launch", "orbit"], ["bread", "flour", "oven", "yeast"], ["goal", "keeper", "match", "league"]]
    rows = [(str(i), " ".join(rng.choice(themes[i % 3], 12)), 1, 1, 1.6e9 + 7 * 86400 * (i % 2)) for i in range(300)]
    rows += [rows[0], ("x", "the of an it", 1, 1, 1.6e9), ("y", "[deleted]", 1, 1, 1.6e9), ("z", None, 1, 1, 1.6e9), (None, "moon", 1, 1, 1.6e9)]
    raw = spark.createDataFrame(rows, "id string, body string, score long, ups long, created_utc double")
    got = comment_topics(raw, topics=3, typical_words=4, max_share=0.5).collect()
    assert {frozenset(r.words) for r in got} == {frozenset(t) for t in themes}
    assert len(got) == 6 and all(r.comment_count == 50 and r.share == pytest.approx(1 / 3, abs=0.05) for r in got)
    assert comment_topics(raw.limit(0)).collect() == []


def test_leaving_out_comments_without_known_words_needs_no_further_mixtures(spark):
    rows = [(str(i), "rocket launch orbit" if i % 2 else "bread flour oven", 1, 1, 1.6e9) for i in range(20)]  # made up for the test
    raw = spark.createDataFrame(rows, "id string, body string, score long, ups long, created_utc double")
    plan = comment_topics(raw, topics=2, max_share=0.6, rounds=1)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("UDF(") <= 4
