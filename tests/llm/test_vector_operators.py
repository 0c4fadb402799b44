"""Whitening, near copies and hard negatives of vectors, against plain computations on small tables."""

import numpy as np
import pytest

from retailpulse.llm.forest import MOST_CELLS, best_cut, branches, count_branches, farthest, similar_groups
from retailpulse.llm.negatives import BoundedScores, hard_negatives, spanning_tree
from retailpulse.llm.whitening import eigenvalue_counter, fit_whitening, leading_eigenpairs, on_grid, whiten_vectors

EMBEDDINGS = "vec_id long, embedding array<double>, unit string, leaf int, label int"


def table(spark, vectors, start=0):
    """Vectors with further columns whose names the operators use themselves."""
    rows = [(start + i, None if v is None else [None if x is None else float(x) for x in v], "x", 1, i % 3) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, EMBEDDINGS)


# ---------------------------------------------------------------- whitening

@pytest.mark.parametrize("values", [
    np.linspace(50, 70, 40), np.exp(np.linspace(-20, 5, 40)), np.full(40, 3.0), np.repeat([7.0, 2.0, 0.0], [12, 12, 16]), np.zeros(3), np.array([5.0])])
def test_leading_eigenpairs(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    found, vectors = leading_eigenpairs((matrix + matrix.T) / 2, 15)
    expected = np.sort(values[values > 1e-12 * values.sum()])[::-1][:15]
    assert found == pytest.approx(expected, abs=1e-12 * (1 + values.max()))
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) < 1e-12 * (1 + values.max())
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12


def test_eigenvalues_above_a_number():
    matrix = np.random.default_rng(2).standard_normal((30, 30))
    matrix += matrix.T
    above, values = eigenvalue_counter(matrix), np.linalg.eigvalsh(matrix)
    assert [above(x) for x in np.linspace(-15, 15, 61)] == [(values > x).sum() for x in np.linspace(-15, 15, 61)]


def test_whitening_matches_a_plain_computation(spark):
    rows = np.random.default_rng(3).standard_normal((200, 6)) * [5, 4, 3, 2, 1, 0]
    odd = [None, [None, *rows[0][1:]], [float("nan"), *rows[0][1:]], [float("inf"), *rows[0][1:]]]
    grid = on_grid(table(spark, [*rows, *odd, rows[0]]))
    fit = fit_whitening(grid, 4)
    white = {r["vec_id"]: r["whitened"] for r in whiten_vectors(grid, fit).collect()}
    assert set(white) == {*range(200), 204}
    whole = np.floor(64 * np.vstack([rows, rows[:1]])) + 1_000_000
    centred = whole - whole.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 201)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([white[i] for i in [*range(200), 204]])
    assert got * np.sign((got * expected).sum(0)) == pytest.approx(expected, abs=1e-8)
    assert fit.explained == pytest.approx(values[::-1][:4] / values.sum()) and fit.identity_error < 1e-9


def test_whitening_without_variation(spark):
    assert fit_whitening(on_grid(table(spark, [None]))) is None
    equal = on_grid(table(spark, [[1, 2, 3]] * 4))
    assert [r["whitened"] for r in whiten_vectors(equal, fit_whitening(equal)).collect()] == [[]] * 4


# ---------------------------------------------------------------- near copies

def plain_groups(vectors, similarity):
    """(links, least id reached) of each vector, by comparing all pairs."""
    usable = [v is not None and None not in v and np.isfinite(v).all() and np.any(v) for v in map(lambda v: v if v is None else list(v), vectors)]
    group, links = list(range(len(vectors))), [0] * len(vectors)
    unit = [np.array(v, float) / np.linalg.norm(v) if ok else None for v, ok in zip(vectors, usable)]
    for i in range(len(vectors)):
        for j in range(i):
            if usable[i] and usable[j] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= similarity:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (links[i], group[i], group[i] == i) for i in range(len(vectors))}


@pytest.mark.parametrize("hub_rows", [0, 500])
def test_similar_groups_match_all_pairs(spark, hub_rows):
    rng = np.random.default_rng(4)
    rows = list(rng.standard_normal((500, 24)))
    for size, noise in ((300, 0.02), (40, 0.1), (8, 0.2), (2, 0.25)):  # crowds of near copies
        rows += list(rng.standard_normal(24) + noise * rng.standard_normal((size, 24)))
    rows += [rows[3]] * 5 + [2 * rows[3], rows[700], np.zeros(24), [1.0, 2.0]]
    rng.shuffle(order := list(range(len(rows))))
    rows = [rows[i] for i in order] + [None, [None] * 24, [float("nan")] * 24]
    got = similar_groups(table(spark, rows), 0.95, trees=12, leaf_rows=60, sample_rows=300, hub_rows=hub_rows).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in got} == plain_groups(rows, 0.95)


def test_similar_groups_of_few_rows(spark):
    none = table(spark, [[1.0]]).limit(0)
    assert similar_groups(none).collect() == []
    assert [tuple(r) for r in similar_groups(table(spark, [None])).collect()] == [(0, 0, 0, True)]
    twice = table(spark, [[1.0, 2.0]]).union(table(spark, [[1.0, 2.0]]))
    assert [tuple(r) for r in similar_groups(twice).collect()] == [(0, 0, 0, True)]


def test_cells_are_cut_only_where_it_saves_work():
    spread, crowd = np.linspace(-1, 1, 1000), np.full(1000, 0.3)
    assert abs(best_cut(spread, 0.05)) < 0.05
    assert best_cut(crowd, 0.05) == np.inf
    assert best_cut(np.concatenate([spread, crowd]), 0.05) < 0.25  # beside the crowd, not through it


def test_roots_keep_near_vectors_together_with_few_copies():
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((1000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rng.standard_normal(rows.shape)
    aside -= (aside * rows).sum(1, keepdims=True) * rows
    near = 0.95 * rows + np.sqrt(1 - 0.95**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    margin = np.sin(np.arccos(0.95) / 2) / 8
    count = count_branches(rows, 1500, margin)
    assert count == 1024
    cells = [set(zip(*(x.tolist() for x in farthest(side, branches(0, count, 64), margin)))) for side in (rows, near)]
    assert len(cells[0]) <= MOST_CELLS * len(rows)
    assert len({row for row, _ in cells[0] & cells[1]}) > 0.94 * len(rows)
    assert count_branches(rows[:1] + 1e-6 * rows, 1500, 1.0) == 4  # all along: no more branches than copies allowed


# ---------------------------------------------------------------- hard negatives

def plain_negatives(rows, anchors, positives, negatives):
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-int(np.dot(v, vector)), i) for i, (_, v) in rows.items() if i != a)
        for minus, p in [(s, i) for s, i in scored if rows[i][0] == label][:positives]:
            fit = [(s, i) for s, i in scored if rows[i][0] != label and 30 * -minus <= 100 * -s <= 90 * -minus][:negatives]
            out |= {(a, p, rank, i, -minus, -s) for rank, (s, i) in enumerate(fit, 1)}
    return out


def test_hard_negatives_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-20, 20, (4, 6))
    rows = {i: (int(rng.integers(0, 3)), [int(x) for x in centres[i % 4] + rng.integers(-3, 4, 6)]) for i in range(300)}
    odd = [(900, None, [1] * 6), (901, 1, None), (None, 1, [1] * 6), (902, 1, [1, 2])]
    frame = spark.createDataFrame([(i, *row, 0) for i, row in rows.items()] + [(*row, 0) for row in odd], "vec_id long, label int, vector array<long>, found int")
    frame = frame.union(frame.where("vec_id = 7"))
    got = hard_negatives(frame, frame.where("vec_id % 10 = 0"), 3, 4, anchor_rows=7, block_rows=50)
    assert {tuple(r) for r in got.collect()} == plain_negatives(rows, range(0, 300, 10), 3, 4)
    assert got.count() == len({tuple(r) for r in got.collect()})
    assert hard_negatives(frame.limit(0), frame).collect() == []


def test_bounds_spare_most_rows():
    rng = np.random.default_rng(6)
    anchors = rng.normal(0, 100, 8).round() + rng.integers(-1, 2, (20, 8))
    rows = rng.normal(0, 10, (5000, 8)).round()
    tree = spanning_tree(anchors)
    assert sorted(at for at, _, _ in tree) == list(range(20)) and {p for _, p, _ in tree[1:]} <= set(range(20))
    scores, again = BoundedScores(rows, anchors), 0
    for at in scores.visit():
        exact = rows @ anchors[at]
        assert (scores.low <= exact).all() and (exact <= scores.high).all()
        open_ = (scores.low != scores.high).sum()
        places, found = scores.within(5000, 6000, np.ones(5000, bool))
        assert set(places) == set(np.flatnonzero((exact >= 5000) & (exact <= 6000))) and (found == exact[places]).all()
        again += open_ - (scores.low != scores.high).sum()
    assert again < 0.2 * 19 * 5000
