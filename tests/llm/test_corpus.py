"""Duplicates, mixing, vectors and page text against brute force on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from parlay.llm import components, html_text, mixing, near_duplicates, queries, vectors


def shingles(text):
    words = (text or "").split()
    return {" ".join(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()


def brute_links(texts):
    sets = [shingles(text) for text in texts]
    return [sum(bool(own) and len(own & other) >= 0.8 * len(own | other) and at != to
                for to, other in enumerate(sets)) for at, own in enumerate(sets)]


def made_up_texts(seed, count):
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.7:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
        else:
            words = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(3, 120))]
        texts.append(" ".join(words))
    return texts


def test_links_equal_brute_force_in_groups_over_several_chunks(spark, monkeypatch):
    texts = made_up_texts(4, 400) + ["one two", "one two", "", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chunk in (near_duplicates.CHUNK, 16):
        monkeypatch.setattr(near_duplicates, "CHUNK", chunk)
        found = {row.id: row for row in near_duplicates.find_near_duplicates(docs).collect()}
        assert [found[at].n_links for at in range(len(texts))] == brute_links(texts)
        assert all(row.kept == (row.component == row.id) for row in found.values())


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = " ".join(f"w{at}" for at in range(60))
    rows = [(5, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (9, "other words", "c"), (None, None, "d"),
            (7, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(row.key for row in left.collect()) == ["b", "c", "d", "e"]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(at, at + 1) for at in range(30)] + [(100, at) for at in range(101, 160)] + [(7, 7), (160, 159)]
    found = dict(components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert all(found[at] == 0 for at in range(31)) and all(found[at] == 100 for at in range(100, 161))


def test_sources_reach_their_targets(spark):
    rng = random.Random(1)
    rows = [(at, "w " * rng.randint(0, 30), rng.choice(["a", "a", "a", "b", "c", "d", None])) for at in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.schedule(docs).toPandas()
    assert len(found) == 3000 and found["copies"].max() <= 2
    by_source = found.assign(taken=found["size"] * found["copies"]).groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "first", "source_size": "first", "size": "sum"})
    assert (by_source["source_size"] == by_source["size"]).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 15).all()
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert abs(by_source["target"].sum() - 1.5 * by_source["size"].sum()) < 1e-3
    # Sources below their cap share by weight: 5, 2, 1, 5, 2 for a, b, c, d and null.
    levels = {target / weight for (_, row), weight in zip(by_source.sort_index().iterrows(), (5, 2, 1, 5, 2), strict=True)
              if (target := row["target"]) < 2 * row["size"] - 1e-6}
    assert levels and max(levels) - min(levels) < 1e-6


def test_running_totals_do_not_depend_on_slices(spark, monkeypatch):
    docs = spark.createDataFrame([(at, "w " * (at % 9), "s") for at in range(500)], "doc_id long, text string, source string")
    whole = sorted(mixing.schedule(docs).select("doc_id", "running").collect())
    monkeypatch.setattr(mixing, "SLICE_ROWS", 20)
    assert sorted(mixing.schedule(docs).select("doc_id", "running").collect()) == whole


def test_mix_repeats_documents_and_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 7), (2, "c d", "y", 8), (3, None, "y", 9)],
                                 "doc_id long, text string, source string, size int")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sorted(row.size for row in mixed.collect()) == [7, 7, 8]
    assert mixing.mix(docs.limit(0)).count() == 0


def made_up_vectors():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(60, 16))
    rows = [(at, (centres[at % 60] + 0.12 * rng.normal(size=16)).tolist()) for at in range(600)]
    rows += [(600 + at, rows[3][1]) for at in range(40)]
    return rows, [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] + [1.0] * 15), (704, []),
                  (705, [1.0, 2.0])]


def test_vector_links_have_high_recall_and_no_false_ones(spark):
    rows, odd = made_up_vectors()
    matrix = np.array([vector for _, vector in rows])
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {row.id: row for row in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    got = np.array([found[at].n_links for at, _ in rows])
    assert (got <= wanted).all() and got.sum() >= 0.9 * wanted.sum()
    assert all((found[at].n_links, found[at].component) == (0, at) for at, _ in odd)


def test_trees_bring_near_vectors_of_a_dense_group_together():
    rng = np.random.default_rng(3)
    dense = vectors.unit(np.sqrt(0.8) * np.eye(32)[:1] + np.sqrt(0.2) * vectors.unit(rng.normal(size=(6000, 32))))
    rows = np.concatenate([dense, vectors.unit(rng.normal(size=(6000, 32)))])
    away = rng.normal(size=rows.shape)
    away = vectors.unit(away - (away * rows).sum(axis=1, keepdims=True) * rows)
    near = 0.95 * rows + np.sqrt(1 - 0.95**2) * away
    trees = vectors.grow_trees(rows, 200)
    together = np.any([tree.leaves(rows) == tree.leaves(near) for tree in trees], axis=0)
    assert together[:6000].mean() > 0.99 and together[6000:].mean() > 0.99
    assert max(np.bincount(tree.leaves(rows)).max() for tree in trees) <= 200


def test_links_of_a_large_group_of_near_copies_are_all_counted(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF_ROWS", 500)
    rng = np.random.default_rng(8)
    rows = [(at, (np.ones(16) + 0.01 * rng.normal(size=16)).tolist()) for at in range(3000)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(row.n_links, row.component) for row in found} == {(2999, 0)}


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CANDIDATE_ROWS", 150)
    rows, odd = made_up_vectors()
    found = vectors.nearest_by_product(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"),
                                       F.col("vec_id") % 100 == 0).collect()
    # The zero vector 701 takes part.
    ids = np.array([at for at, _ in rows] + [701])
    whole = np.floor(1024 * np.array([vector for _, vector in rows] + [[0.0] * 16])).astype(np.int64)
    for query in range(0, 601, 100):
        scores = whole @ whole[query]
        order = [at for at in np.lexsort((ids, -scores)) if ids[at] != query][:10]
        assert sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query) == [
            (rank + 1, ids[at], scores[at]) for rank, at in enumerate(order)]


# An invented page with the parts that an article's text leaves out.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style></head><body class="no-sidebar">
<header><a href="/">Site name</a></header><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>
<div class="cookie-notice"><p>We use cookies on this site, please agree to all of them before you read on.</p></div>
<article><header><h1>A &amp; B</h1></header><p>First <b>para</b>graph with a fairly long run of words, as articles have.
<p>Short.<div class="ad">Buy now</div><script>var x = "</p><p>no</p>";</script>
<p>Last paragraph,&nbsp;again with many words so that the region is dense enough<br>to be found.</p>
<section id="comments"><p>A reader wrote a rather long comment about all this, longer than some paragraphs.</p></section>
</article><aside><p>Related stories</p></aside><form><label>Mail</label></form><footer>&copy; Site</footer></body></html>"""


def test_page_text_has_the_article_alone():
    assert html_text.main_text(PAGE) == (
        "A & B First paragraph with a fairly long run of words, as articles have. Short. Last paragraph, again with "
        "many words so that the region is dense enough to be found.")


def test_pages_without_article_elements_and_broken_pages(spark):
    words = "Many words that stand in one long sentence of the main text of this page. " * 3
    plain = f"<div><a>Home</a> <a>Up</a></div><div id=main><h2>Title</h2><p>{words}</p><p>Ok.</p><p>{words}</p></div>"
    pages = spark.createDataFrame([(1, plain), (2, None), (3, ""), (4, "just text"), (5, "<p>cut <b>off <a href='x"),
                                   (6, "<![x[ <!-- <p>a</p>"), (7, "</div></p><p>stray</p>")], "page_id long, html string")
    found = {row.page_id: row.main_text for row in html_text.extract_text(pages).collect()}
    text = words.strip()
    assert found[1] == f"Title {text} Ok. {text}"
    assert (found[2], found[3], found[4], found[5], found[7]) == ("", "", "just text", "cut off", "stray")


LONG, SHORT = "A sentence of the long section, with a good many words in it. " * 20, "A few words on one more matter, in a sentence."


def test_all_sections_of_a_page_without_an_article_element_stay():
    page = f"""<body><div class=top><ul><li><a>Home</a><li><a>News</a><li><a>About</a></ul></div><main><h1>Title</h1>
        <p>{SHORT}</p><section><h2>One</h2><p>{LONG}</p><p>{LONG}</p></section><section><h2>Two</h2><p>{SHORT}</p></section>
        </main><div><a>Imprint</a> <a>Contact</a></div></body>"""
    long = LONG.strip()
    assert html_text.main_text(page) == f"Title {SHORT} One {long} {long} Two {SHORT}"


def test_wrappers_and_listings_with_names_of_other_parts_stay():
    article = f"<article><p>{LONG}</p><pre>x = 1 <span class='comment'># one</span></pre></article>"
    text = f"{LONG.strip()} x = 1 # one"
    sidebar = f"<div class='site-sidebar'><p>{SHORT}</p></div>"
    for wrapper in ("div class='layout has-sidebar'", "div class='header-fixed'", "div class='sidebar'", "form"):
        assert html_text.main_text(f"<body><{wrapper}>{article}{sidebar}</{wrapper.split()[0]}></body>") == text
    assert html_text.main_text(f"<body><div class='widget'><p>{LONG}</p></div>{sidebar}</body>") == LONG.strip()


def test_page_texts_of_a_landed_table(spark, tmp_path):
    rows = [(1, "http://a.com/", f"<p>{LONG}</p>"), (2, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted(tuple(row) for row in queries.page_texts(spark, str(tmp_path)).collect()) == [
        (1, "http://a.com/", LONG.strip(), len(LONG.strip())), (2, None, "", 0)]
