"""Near duplicates, neighbours, packing, mixing, URL filters and the pipeline on small tables."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailpulse.llm.graph import connected_components
from retailpulse.llm.mixing import mix_sources, share_out
from retailpulse.llm.neardup import candidate_clusters, document_signatures, near_duplicates
from retailpulse.llm.neighbours import cells_by_distance, nearest_vectors
from retailpulse.llm.packing import fill_sequences, pack_documents
from retailpulse.llm.urls import Cascade, judge_urls

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, component long")


def plain_groups(texts, size, similarity):
    """The least document of each group, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similarity * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("seed", range(2))
def test_near_duplicates_match_all_pairs(spark, seed):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randint(0, 99)) for _ in range(rng.randint(1, 120))) for _ in range(40)]
    for base in texts[:12]:
        for _ in range(8):
            words = base.split()
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = "changed" + str(rng.random())
            texts.append(" ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    texts += [None, "", " \n ", "one", "One", "one two", texts[0]]
    rng.shuffle(texts)
    sizes, groups = plain_groups(texts, 5, 80)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (sizes[i], groups[i], groups[i] == i) for i in range(len(texts))}


def test_clusters_link_members_far_from_the_first(spark):
    # 2 is within 56 bits of both 1 and 3, which are 100 bits apart.
    sketches = [(1, [0, 0, 0, 0]), (2, [2**50 - 1, 0, 0, 0]), (3, [2**50 - 1, 2**50 - 1, 0, 0])]
    filed = spark.createDataFrame([(i, [7], s) for i, s in sketches], "doc_id long, keys array<long>, sketch array<long>")
    assert dict(candidate_clusters(filed, 56).collect()) == {1: 1, 2: 1, 3: 1}


def test_long_texts_share_no_filing_by_their_length(spark):
    texts = [" ".join(map(str, range(start, start + 200_000))) for start in (0, 500_000)]
    keys = [set(r["keys"]) for r in document_signatures(documents(spark, texts), 5).collect()]
    assert keys[0] and not keys[0] & keys[1]


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    assert [r["kept"] for r in near_duplicates(documents(spark, [None, ""])).collect()] == [True, True]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, 500 - i) for i in range(1, 30)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (9, 8), (8, 9)], "x long, y long")
    got = dict(connected_components(links).collect())
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 471 for i in range(471, 501)}, 8: 8, 9: 8}


def test_nearest_vectors_are_exact_on_small_tables(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 6)).astype("float32").tolist()
    vectors[10:30] = [vectors[10]] * 20  # equal vectors: ties go by id
    vectors[40:44] = [None, [0.0] * 6, [float("nan")] * 6, [None] * 6]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    usable = {i: np.array(v, "float32").astype(float) for i, v in enumerate(vectors) if i not in range(40, 44)}
    usable = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    want = {q: [i for _, i in sorted((-round(float(usable[q] @ v), 12), i) for i, v in usable.items() if i != q)[:5]]
            for q in usable if q % 20 == 0}
    assert got == want
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_cells_come_in_order_of_distance():
    left, right = np.array([3.0, 1.0, 2.0]), np.array([0.5, 0.1, 4.0, 0.1])
    sums = [left[i] + right[j] for i, j in cells_by_distance(left, right)]
    assert len(sums) == 12 and sums == sorted(sums)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["don't", "Hello,", "a|b", "|", "x.", "..", "été", "3.14", "the", "<|endoftext|>"]) for _ in range(rng.randint(0, 150))) for _ in range(80)]
    texts += [None, "", "word " * 500, "tab\tand\x0bline\r\nend.", "İstanbul ΑΣ"]
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    places = {}
    for r in pack_documents(documents(spark, texts), TOKENIZER, size=128, group_pieces=60).collect():
        ids = want[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["start"] == 128 * r["piece"] and len(ids) == r["length"]
        assert zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        want[r["doc_id"]][r["start"]:r["start"] + r["length"]] = [None] * r["length"]
    assert all(i is None for ids in want.values() for i in ids)
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 128


def test_special_tokens_keep_their_case(spark):
    from tokenizers import Tokenizer

    texts = ["<|endoftext|> <|ENDOFTEXT|> A|b a|B", "<|ENDOFTEXT|> <|endoftext|>", "a|b"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [zlib.crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()) for t in texts]
    got = pack_documents(documents(spark, texts).coalesce(1), TOKENIZER).collect()
    assert [r["ids_crc32"] for r in sorted(got)] == want


def test_no_sequence_holds_a_document_twice(spark):
    rng = random.Random(8)
    once = documents(spark, ["word " * rng.randint(1, 90) for _ in range(60)])
    packed = pack_documents(once.union(once), TOKENIZER, size=128).collect()
    assert len(packed) == 120 == len({(r["sequence_id"], r["doc_id"]) for r in packed})
    assert len({r["sequence_id"] for r in packed}) <= 1.05 * sum(r["length"] for r in packed) / 128 + 1


def test_fullest_combination_fills_sequences():
    lengths = np.array([7, 6, 5, 4, 3, 3, 2])  # 10 + 10 + 10 is possible
    sequence, offset = fill_sequences(lengths, 10)
    assert np.bincount(sequence, lengths).tolist() == [10, 10, 10]


def test_shortages_go_to_siblings_first():
    supply = {("web", "en"): 100.0, ("web", "de"): 10.0, ("books", "en"): 1000.0}
    got = share_out(100, supply, {("web",): 1.0, ("books",): 1.0})
    assert got == {("web", "de"): 10.0, ("web", "en"): 40.0, ("books", "en"): 50.0}
    assert share_out(1e9, supply, {}) == supply
    assert ("web", "de") not in share_out(100, supply, {("web", "de"): 0.0})


def test_mixture_follows_weights_and_repeats_epochs(spark):
    rows = [(i, "word " * (5 + i % 7), "big" if i < 900 else "small") for i in range(1000)] + [(2000, None, "big"), (2001, " ", "none"), (2002, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mix_sources(docs, ["source"], budget_share=0.3, weights={("small",): 2.0, (None,): 0.0}, max_epochs=2)
    rows = taken.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n"), F.max("epoch").alias("e")).collect()
    got = {r["source"]: r for r in rows}
    total = 8 * 1000
    assert abs(got["small"]["n"] - 2 * 800) < 40 and got["small"]["e"] == 1  # all it has, twice
    assert abs(got["big"]["n"] - (0.3 * total - 1600)) < 40 and got["big"]["e"] == 0
    assert set(got) == {"big", "small"}
    assert taken.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mix_sources(docs.limit(0), ["source"]).count() == 0


def test_mixture_takes_everything_when_weights_match_the_text(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "'a b c' AS text", "IF(id < 200, 'x', 'y') AS source")
    taken = mix_sources(docs, ["source"], weights={})
    assert sorted(r["doc_id"] for r in taken.collect()) == list(range(400))


def test_cascade_is_exact_at_any_size(spark):
    keys = spark.range(5000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    # Two bits a key let through very many others; further levels set that right.
    cascade = Cascade(keys, bits_per_key=2, hashes=1)
    assert len(cascade.levels) > 3
    assert keys.where(cascade.contains() != F.col("listed")).isEmpty()


def test_url_rules_and_hosts(spark):
    urls = ["http://A.Example.org/es/x?q", "https://example.org/en/12#a", "https://x.org/", "https://x.org", "http://shop.com/de/1", None,
            "no scheme", "ftp://bad.net/x", "http://good.net?u=http://bad.net/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("bad.net",), ("absent.net",)], "host string")
    got = [tuple(r)[1:] for r in judge_urls(pages, listed).orderBy("page_id").collect()]
    assert got == [("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
                   ("x.org", "/", "org/", "allow"), ("x.org", "", None, "allow"), ("shop.com", "/de/1", "com/de/", "block"),
                   ("", "", None, "allow"), ("", "", None, "allow"), ("bad.net", "/x", None, "block"), ("good.net", "", None, "allow")]
    assert judge_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        docs = docs.checkpoint()
    assert 0 < docs.select("doc_id").distinct().count() < before
    assert corpus_pipeline.run(spark, root).count() >= docs.count()
