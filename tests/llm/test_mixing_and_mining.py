"""Source mixing, ranked lexical search and hard negatives, each against a plain version."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import hard_negatives, ranked_search, source_mix
from strata.sources.tables import read_table

# ------------------------------------------------------------------ source mixing


def targets_by_turns(sizes, weights, share, most):
    """Targets found by sharing out again and again what is over."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(order)}
    target, left, open_ones = {}, share * sum(sizes.values()), list(order)
    while open_ones:
        unit = left / sum(weight[s] for s in open_ones)
        full = [s for s in open_ones if unit * weight[s] > most * sizes[s]]
        for s in full or open_ones:
            target[s] = most * sizes[s] if full else unit * weight[s]
            left -= target[s]
            open_ones = [o for o in open_ones if o != s]
    return target


def check_mix(rows, found, weights=(3, 1, 2), share=1.5, most=2.0):
    size = lambda text: len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    assert sorted(((r["doc_id"] is None, r["doc_id"]), r["size"]) for r in found) == sorted(((i is None, i), size(t)) for i, _, t in rows)
    sizes, taken, cut = collections.Counter(), collections.Counter(), collections.Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        cut[r["source"]] += bool(r["size"] and r["taken"] % r["size"])
        assert 0 <= r["taken"] <= most * r["size"]
    target = targets_by_turns(sizes, weights, share, most)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= 1 and cut[s] <= 1 for s in sizes)


def test_mix_meets_every_target_to_the_word(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", 7)  # several levels of blocks
    draw = random.Random(3)
    rows = [(n, "hot" if n % 3 else draw.choice(["a", "B", "é", None, ""]), "w\u00a0x " * min(int(draw.paretovariate(0.6)), 3000)) if n % 11 else (n, "b", None)
            for n in range(700)] + [(5, "hot", "again and again")] * 3 + [(None, "b", " \t lone\x0bword\n")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as size", "'x' as target", "2 as words")
    found = source_mix.mix(docs).collect()
    check_mix(rows, found)
    again = source_mix.mix(docs.repartition(5, "text")).collect()
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(key, found)) == sorted(map(key, again))


def test_mix_of_tables_without_words(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, " \n")], "doc_id long, source string, text string")
    assert [(r["target"], r["taken"]) for r in source_mix.mix(docs).collect()] == [(0.0, 0), (0.0, 0)]
    assert source_mix.mix(docs.where("false")).count() == 0


def test_each_document_is_taken_as_often_as_its_share_says(spark):
    """Over many draws a document's words agree with its expected number."""
    rows = [(1000 * group + n, f"s{group}", "w " * (n + 1)) for group in range(600) for n in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    shares = source_mix.mix(docs, weights=(1,), share=1.4).groupBy("size").agg(F.avg(F.col("taken") / F.col("size")).alias("copies")).collect()
    assert len(shares) == 6 and all(abs(r["copies"] - 1.4) < 0.09 for r in shares)


def test_mixed_documents(spark, odd):
    found = source_mix.mixed_documents(spark, odd)
    assert found.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    check_mix([tuple(r) for r in read_table(spark, odd, "documents").select("doc_id", "source", "text").collect()], found.collect())


# ------------------------------------------------------------------ ranked search


def terms_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def rank_all(items, docs, k=10):
    counted = [(doc_id, collections.Counter(terms_of(text))) for doc_id, text in docs if doc_id is not None]
    total, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = collections.Counter(term for _, c in counted for term in c)
    wanted = collections.defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(terms_of(text))
    found = set()
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, counts in counted:
            m = 10 + 90 * counts.total() * total // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in terms if t in counts)
            scores += [(-score, doc_id)] if score else []
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if item_id is not None}
    return found


@pytest.mark.parametrize("block_terms, slice_bytes", [(200_000, 8_000_000), (300, 2_000)])
def test_search_equals_scoring_all_documents(spark, monkeypatch, block_terms, slice_bytes):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", slice_bytes)
    draw = random.Random(5)
    words = [f"w{n}" for n in range(300)] + ["ÉTÉ", "été", "Σ", "naïve", "x\xa0y", "A1", "a1"]
    text = lambda n: draw.choice([" ", "-", "\n", "_"]).join(words[min(int(draw.paretovariate(0.4)), len(words)) - 1] for _ in range(n))
    docs = [(n, text(draw.choice([1, 3, 20, 60, 900]))) for n in range(300)]
    docs += [(300 + n, docs[7][1]) for n in range(25)] + [(400, None), (401, ""), (402, "-- ?"), (None, "w1 w2")]
    items = [(n, text(draw.choice([1, 5, 40]))) for n in range(40)] + [(3, "w9"), (90, None), (91, "nowhere"), (None, "w1"), (92, docs[7][1])]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string").selectExpr("*", "'x' as score", "0 as terms")
    found = ranked_search.search(frame(items, "item_id"), frame(docs, "doc_id").repartition(3))
    assert {tuple(r) for r in found.collect()} == rank_all(items, docs) and found.count() == len(rank_all(items, docs))


def test_search_of_and_in_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [tuple(r)[:3] for r in ranked_search.search(items, docs).collect()] == [(1, 1, 1)]
    assert ranked_search.search(items.where("false"), docs).count() == ranked_search.search(items, docs.where("false")).count() == 0


def test_benchmark_matches(spark, odd):
    rows = lambda name: [tuple(r)[:2] for r in read_table(spark, odd, name).collect()]
    assert {tuple(r) for r in ranked_search.benchmark_matches(spark, odd).collect()} == rank_all(rows("benchmark"), rows("documents"))


# ------------------------------------------------------------------ hard negatives


def mine_all(anchors, vectors, scale=256):
    sound = lambda rows: [(i, l, [math.floor(x) * scale if abs(x) > 2**53 else math.floor(x * scale) for x in v]) for i, l, v in rows
                          if None not in (i, l, v) and v and all(x is not None and math.isfinite(x) for x in v)]
    clip = lambda x: max(min(x, 2**63 - 1), -(2**63))
    anchors, vectors, found = sound(anchors), sound(vectors), set()
    for i, label, vector in anchors:
        ranked = sorted((-clip(sum(a * b for a, b in zip(vector, v))), j, l) for j, l, v in vectors if j != i and len(v) == len(vector))
        for p, j, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [(n, other) for n, other, l in ranked if l != label and 50 * -p <= 100 * -n <= 95 * -p]
            found |= {(i, j, rank, other, -p, -n) for rank, (n, other) in enumerate(fit[:3], 1)}
    return found


@pytest.mark.parametrize("width, shard, block, size", [(64, 16_384, 2_048, 1), (11, 50, 7, 1), (3, 40, 9, 1e6), (3, 40, 9, 1e12), (5, 60, 9, 1e200), (2, 30, 30, 0.001)])
def test_negatives_equal_those_of_comparing_all(spark, monkeypatch, width, shard, block, size):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    draw = random.Random(width)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(n, draw.choice([0, 0, 1, 2]), [size * (c + draw.gauss(0, 0.7)) for c in draw.choice(centres)]) for n in range(150)]
    rows += [(150 + n, n % 3, rows[0][2]) for n in range(12)]  # ties
    rows += [(170, None, rows[0][2]), (171, 0, None), (172, 0, []), (173, 1, [1.0] * (width + 1)), (174, 1, [math.nan] * width),
             (175, 1, [math.inf] * width), (None, 1, rows[0][2]), (176, 1, [None] * width)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").selectExpr("*", "1 as shard", "'x' as score")
    found = hard_negatives.mine(vectors.where("vec_id % 5 = 0"), vectors).collect()
    wanted = mine_all([r for r in rows if r[0] is not None and r[0] % 5 == 0], rows)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
    assert wanted or size > 1e10  # beyond 64 bits all scores are equal


def test_repeated_rows_and_empty_tables(spark):
    rows = [(n, n % 2, [1.0, n / 10]) for n in range(10)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    once = hard_negatives.mine(vectors, vectors)
    assert once.count() and sorted(once.collect()) == sorted(hard_negatives.mine(vectors.union(vectors), vectors.union(vectors)).collect())
    assert hard_negatives.mine(vectors.where("false"), vectors).count() == hard_negatives.mine(vectors, vectors.where("false")).count() == 0


def test_embedding_negatives(spark, odd):
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in read_table(spark, odd, "embeddings").collect()]
    rows = [(i, (l + 1) % 10 if i is not None and l is not None and i % 7 == 0 else l, v) for i, l, v in rows]
    found = hard_negatives.embedding_negatives(spark, odd).collect()
    assert {tuple(r) for r in found} == mine_all([r for r in rows if r[0] is not None and r[0] % 50 == 0], rows)
