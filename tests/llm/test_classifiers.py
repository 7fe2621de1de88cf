"""Language identification, toxicity and URL models on small made-up rows and held-out tables."""

import math
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from parlay.llm import languages, queries, toxicity, urls

SCHEMA = "doc_id long, text string, lang string, lang_pred int"


def test_languages_of_held_out_documents(spark, sf01):
    found = queries.document_languages(spark, sf01).where("held_out")
    right = found.join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", 0), (2, "der Hund und die Katze", "de", 0), (None, "the hen", "en", 0),
            (3, None, "en", 0), (4, "", None, 0), (5, "12 + 3!", "de", 0), (6, "und der die " * 90_000, None, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {row.doc_id: row for row in languages.identify_languages(docs, languages.fit(docs)).collect()}
    assert [found[at].lang_pred for at in (1, 2, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "de"]
    assert found[3].lang_rejected and found[5].lang_rejected and not found[1].lang_rejected
    assert all(0 <= row.lang_score <= 1 for row in found.values())


def test_documents_in_a_language_not_learned_are_rejected(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    for left_out in ("en", "fr"):
        model = languages.fit(docs.where(F.col("lang") != left_out))
        found = languages.identify_languages(docs, model).groupBy((F.col("lang") == left_out).alias("foreign")).agg(
            F.avg(F.col("lang_rejected").cast("int"))).collect()
        rejected = dict(map(tuple, found))
        assert rejected[True] > 0.95 and rejected[False] < 0.01


def test_every_language_is_learned(spark):
    # Invented languages, each with letters of its own.
    rows = [(2 * at + copy, " ".join(chr(0x4E00 + 20 * at + letter) * 2 for letter in range(20)), f"l{at}", 0)
            for at in range(230) for copy in range(2)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = languages.identify_languages(docs, languages.fit(docs))
    assert found.where("lang_pred != lang or lang_rejected").count() == 0


def test_without_known_languages_all_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None, 0)], SCHEMA)
    assert languages.identify_languages(docs, languages.fit(docs)).first().lang_pred == "und"


def test_counts_of_a_long_text_equal_those_of_its_whole(monkeypatch):
    text = "Ein Satz, mit Wörtern. " * 40
    whole = languages.count_ngrams([text, "kurz"])
    monkeypatch.setattr(languages, "PART_CHARS", 100)
    # Only n-grams at the cuts may count twice.
    assert np.abs(languages.count_ngrams([text, "kurz"]) - whole).sum() < 0.05 * whole.sum()


def test_nearest_examples_are_those_of_a_full_search():
    rng = np.random.default_rng(2)
    idf = rng.uniform(1, 5, 40)
    rows = [(at, int(rng.integers(2)), sorted(rng.choice(40, rng.integers(1, 6), replace=False).tolist()))
            for at in range(500)]
    index = toxicity.ExampleIndex([f"w{at}" for at in range(40)], idf, rows)
    by_id = {row[0]: row[2] for row in rows}
    vectors = np.zeros((500, 40))
    for at, id_ in enumerate(index.ids):
        vectors[at, by_id[id_]] = idf[by_id[id_]] / np.linalg.norm(idf[by_id[id_]])
    for _ in range(60):
        terms = sorted(rng.choice(40, 4, replace=False).tolist())
        cosines = vectors[:, terms] @ (idf[terms] / np.linalg.norm(idf[terms]))
        _, found = index.nearest(terms)
        assert np.allclose(found, np.sort(cosines)[::-1][:toxicity.NEIGHBOURS])


def test_toxic_words_are_learned_from_labels(spark):
    # Invented texts; "grumk" and "blarf" stand for insults.
    texts = [(at, f"w{at % 7} w{at % 11} plain words" + (" grumk blarf" if at % 5 == 0 else "")) for at in range(200)]
    docs = spark.createDataFrame([*texts, (900, "You GRUMK, blarf!"), (901, "plain words"), (902, None), (903, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(at, int(at % 5 == 0)) for at, _ in texts] + [(0, 1), (950, 1), (None, 1), (901, None)],
                                   "doc_id long, toxic int")
    found = {row.doc_id: row for row in toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    assert found[900].toxic and found[900].toxic_evidence
    assert not any(found[at].toxic for at in (901, 902, 903, 1))


def test_without_toxic_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).first().toxicity == 0


def test_rules_decide_urls_and_models_the_rest(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    rows = [(1, "http://A.Example.com/en/1?x#y"), (2, "https://www.example.com/en/2"), (3, "http://other.com/en/"),
            (4, "http://notexample.com/en/"), (5, None), (6, "no scheme/en/"), (7, "http://com"), (8, "http://x.org/en/77")]
    rows += [(100 + at, f"http://s{at}.example.com/{'en' if at % 2 else 'fr'}/{at}") for at in range(60)]
    rows += [(200, "http://s5.example.org/fr/8")]
    pages = spark.createDataFrame([(*row, "extra") for row in rows], "page_id long, url string, host string")
    found = {row.page_id: row for row in urls.judge_urls(pages, rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule) == ("a.example.com", "/en/1", "example.com/en/")
    assert [found[at].rule for at in (2, 3, 4, 7)] == ["www.example.com/en/", "com/", "com/", None]
    assert (found[5].host, found[5].path, found[6].host, found[5].score) == ("", "", "", 0.0)
    assert (found[8].verdict, found[200].verdict) == ("block", "allow")


def test_url_ratios_equal_those_computed_one_by_one(spark):
    strings = {True: ["ab.com/ab", "aa.com"], False: ["zz.com/z"]}
    rows = [(at, f"http://{text}", allowed) for allowed, texts in strings.items() for at, text in enumerate(texts)]
    judged = urls.with_cells(urls.with_host_and_path(spark.createDataFrame(rows, "page_id long, url string, allowed boolean")))
    ratios = urls.learn_ratios(spark, judged).first().ratios

    def model(texts):
        after = defaultdict(Counter)
        for text in texts:
            padded = "  " + text
            for at in range(2, len(padded)):
                for width in range(3):
                    after[padded[at - width:at], width][padded[at]] += 1

        def chance(context, symbol):
            counts = after[context, len(context)]
            if not context:
                return (counts[symbol] + 1) / (counts.total() + urls.WIDTH)
            shorter = chance(context[1:], symbol)
            return (counts[symbol] + len(counts) * shorter) / (counts.total() + len(counts)) if counts else shorter

        return chance

    allowed, blocked = model(strings[True]), model(strings[False])
    for cell in ("ab.", "m/a", "qqq", "  z", "zz.", " ab"):
        a, b, c = map(urls.SYMBOLS.index, cell)
        wanted = math.log(allowed(cell[:2], cell[2]) / blocked(cell[:2], cell[2]))
        assert math.isclose(ratios[(a * urls.WIDTH + b) * urls.WIDTH + c], wanted, abs_tol=1e-9), cell
