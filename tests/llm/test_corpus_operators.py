"""Operators that compare documents, vectors and pages with each other, and the pipeline."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import decontaminate, main_text, near_duplicates, nearest, url_filter, warc
from strata.session import new_run_folder
from strata.sources.tables import read_table


def multiset(text):
    words = (text or "").lower().split()
    runs = collections.Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))) if words else {}
    return {(run, n) for run, count in runs.items() for n in range(count)}


def groups_by_comparing_all(rows):
    parts, group = [multiset(text) for _, text in rows], list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            same = (rows[a][1] or "") == (rows[b][1] or "")
            if same or parts[a] and len(parts[a] & parts[b]) >= 0.8 * len(parts[a] | parts[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return {frozenset(n for n, g in enumerate(group) if g == one) for one in group}


def test_groups_equal_those_of_comparing_all_texts(spark):
    draw = random.Random(1)
    words = [f"w{n}" for n in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    rows = [(n, text) for n, text in enumerate([None, "", " ", "one two", "one two", "One  two", "same " * 30, "same " * 31, "same " * 60])]
    for edits in [0, 1, 2, 3, 4, 5, 6] * 6:  # near copies whose pairs lie on both sides of the threshold
        copy = list(base)
        for _ in range(edits):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + n, " ".join(draw.choice(words) for _ in range(80))) for n in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as key", "0 as node")
    keys = near_duplicates.with_keys(docs.select("doc_id", "text")).join(near_duplicates.duplicate_groups(docs).drop("first_id"), "key")
    found = collections.defaultdict(set)
    for row in keys.collect():
        found[row["group_id"]].add(row["doc_id"])
    assert set(map(frozenset, found.values())) == groups_by_comparing_all(rows)
    assert all(min(members) == group for group, members in found.items())
    kept = near_duplicates.keep_one(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(found) and kept.columns == docs.columns


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (1, "d e f"), (None, None)], "doc_id long, text string")
    assert sorted(r["text"] or "" for r in near_duplicates.keep_one(docs).collect()) == ["", "a b c", "d e f"]
    assert near_duplicates.keep_one(docs.where("false")).count() == 0


def test_components_of_a_star_and_a_chain(spark):
    star = [(n, 1) for n in range(2, 3000)]
    chain = [(n, n + 1) for n in range(5000, 5040)]
    labels = near_duplicates.components(spark.createDataFrame(star + chain + [(2999, 4000)], "node long, centre long"))
    expected = {n: 1 for n in [*range(1, 3000), 4000]} | {n: 5000 for n in range(5000, 5041)}
    assert {r["node"]: r["component"] for r in labels.collect()} == expected


def test_members_of_one_bucket_are_joined_in_parts(spark):
    members = spark.createDataFrame([(n, 0, 0 if n < 900 else n) for n in range(1000)], "node long, band int, bucket long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_duplicates.with_bucket(members, "n > 1", F.count("*").alias("n"))
        assert {(r["node"], r["n"]) for r in found.collect()} == {(n, 900) for n in range(900)}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(band#\d+, bucket#\d+L, part#\d+", plan)


def test_signatures_estimate_weighted_similarity():
    a, b = np.arange(1, 301, dtype=np.uint64), np.arange(101, 401, dtype=np.uint64)
    a, b = np.concatenate([a, np.repeat(a[-100:], 6)]), np.concatenate([b, np.repeat(b[:100], 2)])
    agree = []
    for n in range(60):
        found = near_duplicates.mix(np.concatenate([a, b]) + np.uint64(n * 1000))
        first, second = near_duplicates.signatures(found, np.array([len(a), len(b)]))
        agree.append((first == second).mean())
    counts = [collections.Counter(x.tolist()) for x in (a, b)]
    expected = sum((counts[0] & counts[1]).values()) / sum((counts[0] | counts[1]).values())
    assert abs(np.mean(agree) - expected) < 0.03


def test_leaks_equal_a_search_for_all_runs_of_words(spark, sf001):
    docs, items = (read_table(spark, sf001, name) for name in ("documents", "benchmark"))
    plain = lambda text: [w for w in (re.sub(r"\W+", "", w) for w in text.lower().split()) if w]
    runs = lambda text: {tuple(w[n : n + 5]) for w in [plain(text)] for n in range(len(w) - 4)}
    wanted = {r["item_id"]: runs(r["text"]) for r in items.collect()}
    expected = {(r["doc_id"], item) for r in docs.collect() for own in [runs(r["text"])] for item, there in wanted.items()
                if len(own & there) >= 0.8 * len(there)}
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()} == expected
    clean = decontaminate.drop_leaks(docs, items)
    assert clean.count() == docs.count() - len({doc for doc, _ in expected})


def test_leaks_of_short_long_and_empty_items(spark):
    long = " ".join(f"word{n}" for n in range(700))
    items = spark.createDataFrame([(1, "What is blue?\nThe sky above."), (2, long), (3, None), (4, "..."), (5, "solo"), (1, "What is blue?\nThe sky above.")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "x " * 500 + "what IS blue - the sky, above"), (2, "y " * 300 + long + " z" * 900), (3, None), (4, "blue sky"), (None, "a Solo b")],
                                 "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, items).collect()} == {(1, 1), (2, 2), (None, 5)}
    assert decontaminate.find_leaks(docs, items.where("false")).count() == 0
    assert decontaminate.drop_leaks(docs.where("false"), items).count() == 0


def test_leaks_and_scores_do_not_depend_on_how_items_are_grouped(spark, sf001, monkeypatch):
    docs, items = (read_table(spark, sf001, name) for name in ("documents", "benchmark"))
    long = spark.createDataFrame([(10_000, " ".join(f"word{n}" for n in range(700))), (10_001, None)], "item_id long, text string")
    items = items.select("item_id", "text").union(long)
    found = lambda: {(r["doc_id"], r["item_id"]): r["score"] for r in decontaminate.find_leaks(docs, items).collect()}
    whole = found()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 20)
    parts = found()
    assert whole and parts.keys() == whole.keys()
    assert all(abs(parts[pair] - score) < 1e-5 for pair, score in whole.items())


def test_pivot_words_lead_to_every_block_that_can_reach_the_threshold(monkeypatch):
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, rng.integers(1, 40)) % 300) for _ in range(400)]
    words = [sum(decontaminate.item_words(text), []) for text in texts]
    whole = decontaminate.Statistics(400, sum(map(len, words)) / 400, collections.Counter(w for own in words for w in set(own)))
    docs = pa.array([" ".join(w for w in text.split() if rng.random() < 0.9) + " and more" for text in texts] + [""])
    search = lambda: [index.leaks(docs) for index in decontaminate.build_indexes(list(enumerate(texts)), whole)]
    monkeypatch.setattr(decontaminate, "OVERLAP", 0.0)  # all that reach the threshold
    found = search()
    monkeypatch.setattr(decontaminate.ItemIndex, "pivots", staticmethod(lambda terms, shares, items_with: terms))
    assert found == search() and len(found[0]) > 400


def test_scores_weigh_words_by_the_whole_benchmark(spark):
    words = [f"word{n}" for n in range(30)]
    texts = [" ".join(words), "word29 " * 5 + " ".join(f"long{n}" for n in range(200)), "word29 and word1", "other words"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words[:-1]))], "doc_id long, text string")
    rarity = lambda word: np.log(1 + (4 - n + 0.5) / (n + 0.5)) if (n := sum(word in text.split() for text in texts)) else 0
    weights = [rarity(word) for word in words]  # each word is there once, so length and count weigh them alike
    (found,) = decontaminate.find_leaks(docs, items).collect()
    assert found["item_id"] == 0 and abs(found["score"] - sum(weights[:-1]) / sum(weights)) < 1e-5


def test_nearest_equals_comparing_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 300)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 20)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 16)
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(size=(700, 8)), np.ones((200, 8))]).astype(np.float32)  # with many ties
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(2000, None, "x"), (2020, [float("nan")] * 8, "x"), (2040, [1.0] * 7 + [None], "x"), (2060, [1.0], "x"), (None, [1.0] * 8, "x"), (2080, [], "x"), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    whole = np.floor(vectors.astype(np.float64) * 64)
    expected = set()
    for query in range(0, 900, 20):
        scores = whole @ whole[query]
        best = [n for n in np.lexsort((np.arange(900), -scores)) if n != query][:20]
        expected |= {(query, rank, int(n), int(scores[n])) for rank, n in enumerate(best, 1)}
    found = nearest.nearest(table.where("vec_id % 20 = 0"), table)
    assert {tuple(r) for r in found.collect()} == expected
    assert nearest.nearest(table.where("false"), table.where("false")).count() == 0


def test_archives_return_what_was_written(spark):
    rows = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/ c\n", "x" * 300_000), (4, "u", None), (5, "u", ""), (None, "u", "z"), (6, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as payload")
    folder = new_run_folder(spark, "archive-test")
    index = warc.write_archives(pages, folder)
    found = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {(i, r["refers_to"]) for i, r in found.items() if r["record_type"] == "revisit"} == {(1, 2), (4, 5)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(payload), warc.base32_digest(payload))
        assert found[page_id]["record_type"] == "revisit" or bytes(found[page_id]["payload"]) == payload
    assert warc.read_records(index.where("page_id = 3"), folder).count() == 1
    empty = new_run_folder(spark, "archive-test")
    assert warc.read_records(warc.write_archives(pages.where("false"), empty), empty).count() == 0


@pytest.mark.parametrize("url, expected", [
    ("https://WWW.Example.com/en/1?x", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
    ("http://m.example.com/en/#a", ("m.example.com", "/en/", "example.com/en/", "block")),
    ("http://a.net/es/x", ("a.net", "/es/x", "net/es/", "block")),
    ("http://example.com", ("example.com", "", None, "allow")),
    ("http://bcom/en/", ("bcom", "/en/", None, "allow")),
    ("a://b://c/d", ("b:", "//c/d", None, "allow")),
    ("example.com/en/", ("", "", None, "allow")),
    (None, ("", "", None, "allow")),
])
def test_url_rules(spark, url, expected):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, rule string")
    assert tuple(url_filter.judge_urls(pages).first())[1:] == expected


PAGE = """<html><head><title>T</title><script>var a="</p>";</script></head><body class="has-sidebar"><header>Site name</header>
<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies for many good reasons</div>{article}
<aside>Other news of the day</aside><section id="comments"><p>Nice text, I read it twice and liked it</p></section><footer>Imprint</footer></body></html>"""


@pytest.mark.parametrize("article, text", [
    ("<article><h1>Head &amp; line</h1><p>First  part<br>goes on</p><form>Mail <input></form><p>Last.</article>", "Head & line\nFirst part goes on\nLast."),
    ("<div><h1>Title</h1><p>Words of a page <b>without</b> an article element</p><ul><li>one item here</li></ul></div>",
     "Title\nWords of a page without an article element\none item here"),
    ("<main><p>Cut off &lt;here&gt; and n<p", "Cut off <here> and n"),
])
def test_main_text(article, text):
    costs = {"p": 0.05, "h1": 0.05, "b": 0.05, "br": 0.05, "ul": 0.5, "li": 0.5, "div": 1.0, "nav": 4.0, "footer": 4.0}
    page = PAGE.format(article=article) if not article.endswith("<p") else PAGE.partition("{article}")[0] + article
    assert main_text.extract(page, costs) == text


def test_main_text_of_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "", "x"), (2, "u", "<p>", "x"), (None, "u", "just words", "x")],
                                  "page_id long, url string, html string, text string")
    rows = main_text.extract_pages(pages.coalesce(1), main_text.learn_costs(pages)).collect()
    assert [r["text"] for r in rows] == ["", "", "", "just words"]
    assert main_text.extract_pages(pages.where("false"), main_text.learn_costs(pages.where("false"))).count() == 0


def test_texts_with_letters_stay_if_no_language_is_known(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "a plain text", None), (2, "Текст " * 100, None), (3, "12 34 !", None), (4, "", None), (5, None, None), (None, "é", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, None}


def test_pipeline_over_odd_tables(spark, odd):
    import corpus_pipeline

    docs = read_table(spark, odd, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept
    assert corpus_pipeline.run(spark, odd).where("not exact").count() == 0


def test_exact_scores_of_very_large_components(spark):
    draw = random.Random(4)
    for size in (1e5, 1e8, 1e150):
        rows = [(n, [draw.gauss(0, size if n % 3 else 1) for _ in range(8)]) for n in range(60)]
        table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        whole = {n: [int(x) * 64 if abs(x) > 2**53 else math.floor(x * 64) for x in v] for n, v in rows}
        clip = lambda x: max(min(x, 2**63 - 1), -(2**63))
        wanted = {(q, rank, n, -score) for q in range(0, 60, 20) for rank, (score, n) in enumerate(sorted(
            (-clip(sum(a * b for a, b in zip(whole[q], v))), n) for n, v in whole.items() if n != q)[:20], 1)}
        assert {tuple(r) for r in nearest.nearest(table.where("vec_id % 20 = 0"), table).collect()} == wanted


def test_hosts_with_many_labels(spark):
    hosts = ["a." * 20_000 + "net", "net", "x.www.example.com", "www.example.com", "example.com", ""]  # made up for this test
    pages = spark.createDataFrame([(n, f"http://{host}/es/en/") for n, host in enumerate(hosts)], "page_id long, url string")
    assert [r["rule"] for r in url_filter.judge_urls(pages).orderBy("page_id").collect()] == ["net/es/", "net/es/", "com/", "com/", "com/", None]


def test_items_are_found_whatever_the_case_of_their_letters(spark):
    item = "\u039f \u039b\u039f\u0393\u039f\u03a3 \u03a4\u0397\u03a3 \u03a0\u039f\u039b\u0395\u03a9\u03a3 \u0395\u0399\u039d\u0391\u0399 \u039a\u0391\u039b\u039f\u03a3"
    table = lambda name, texts: spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
    found = decontaminate.find_leaks(table("doc_id", [f"so {item} it is", "something else"]), table("item_id", [item]))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(0, 0)]


@pytest.mark.parametrize("body, text", [
    ("".join(f"<div>these are six words number {n}</div>" for n in range(10)), "\n".join(f"these are six words number {n}" for n in range(10))),
    ("<div>An opening of a few plain words.</div><ul><li>one thing</li><li>another thing</li></ul><div>And a closing line after it.</div>",
     "An opening of a few plain words.\none thing\nanother thing\nAnd a closing line after it."),
    ("<article><p>The main part of it.</p><section class='related-work'><p>Others did this before us.</p></section>"
     "<div class='related-posts'><p>Read this next</p></div></article>", "The main part of it.\nOthers did this before us."),
])
def test_articles_come_out_whole(body, text):  # pages made up for this test, with costs as pages with menus teach them
    costs = dict.fromkeys(["div", "ul", "li", "a", "section"], 4.0) | {"p": 0.1}
    assert main_text.extract(f"<html><body><nav><a>Home</a></nav>{body}<footer>Imprint and more</footer></body></html>", costs) == text


def test_pipeline_keeps_all_columns_and_takes_an_empty_table(spark, scratch):
    import corpus_pipeline

    rows = [(n, f"the cat and the dog number {n} " * 5, "en", n, f"own {n}") for n in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, _id long, lang_pred string")
    assert sorted(corpus_pipeline.known_language(spark, docs, "").collect()) == sorted(docs.collect())
    assert near_duplicates.keep_one(docs.union(docs)).count() <= 8 and near_duplicates.keep_one(docs).columns == docs.columns
    docs.select("doc_id", "text", "lang").where("false").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
