import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_toxic
from tagpulse.llm import language, toxicity
from tagpulse.llm.url_filter import UrlRule, _with_rates_of_others, judge

PLAIN = "the quiet garden holds stones water light and a path that leads past trees to an open gate".split()
#: Invented marker words: the tests need texts that a label can be learned from.
RUDE = ["grubfink", "snotwaddle", "mudlicker"]


def labelled_texts(n, seed):
    draw, rows, labels = random.Random(seed), [], []
    for i in range(n):
        words = draw.choices(PLAIN, k=draw.randint(20, 200))
        if toxic := i % 4 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(RUDE))
        rows.append((i, " ".join(words), "en", "a"))
        labels.append((i, int(toxic)))
    return rows, labels


def test_toxicity_of_held_out_texts(documents, spark):
    rows, labels = labelled_texts(400, 1)
    model = toxicity.train(documents(rows), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    fresh, truth = labelled_texts(200, 2)
    docs = documents(fresh)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", model.score(docs.text).alias("score")).collect()}
    right = sum((scores[i] >= 0.5) == (y == 1) for i, y in truth)
    assert right >= 195 and all(0 <= s <= 1 for s in scores.values())
    assert len(model.index) < 1000


def test_toxicity_odd_rows(odd_documents, clashing, documents, spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, None), (None, 1), (5, 0), (99, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(clashing, labels)
    scores = [r[0] for r in odd_documents.select(model.score(odd_documents.text)).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    untaught = toxicity.train(documents([]), labels)
    assert {r[0] for r in odd_documents.select(untaught.score(odd_documents.text)).collect()} == {0.5}


@pytest.mark.parametrize("taught", [0, 4, 400])
def test_only_texts_with_toxic_features_are_dropped(documents, spark, tables, taught):
    rows, truth = labelled_texts(400, 1)
    # as many toxic texts as others, or fewer labels than any weight needs
    labels = [(i, y) for i, y in truth if i % 4 < 2][:taught]
    docs = documents(rows + [(1000, "", "en", "a"), (1001, None, "en", "a"), (1002, "unheard", "en", "a")])
    folder = tables(labels=spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    kept = {r["doc_id"] for r in drop_toxic(spark, docs, folder).collect()}
    assert kept >= {1000, 1001, 1002}
    assert len(kept) == 403 if taught < 400 else len(kept & {i for i, y in truth if y}) <= 5 and len(kept) >= 290


def spoken(language_seed, n):
    """Made-up languages: words from syllables that each draws for itself."""
    draw = random.Random(language_seed)
    syllables = ["".join(draw.choices("abcdefghijklmnoprstuvwé", k=3)) for _ in range(40)]
    vocabulary = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(300)]
    return [" ".join(draw.choices(vocabulary, k=draw.randint(15, 400))) for _ in range(n)]


def test_language_of_held_out_texts(documents):
    texts = [(lang, text) for lang, seed in (("aa", 1), ("bb", 2), ("cc", 3)) for text in spoken(seed, 90)]
    rows = [(i, text, lang, "s") for i, (lang, text) in enumerate(texts)]
    docs = documents(rows)
    model = language.train(docs.where("doc_id % 3 <> 0"))
    held = docs.where("doc_id % 3 = 0").withColumn("lower", F.upper("text"))
    found = held.select("lang", model.predict(held.text).alias("p"), model.predict(held.lower).alias("upper")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 0.97 * len(found)
    assert sum(r["lang"] == r["upper"]["lang"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_language_odd_rows(odd_documents, clashing, documents):
    model = language.train(clashing)
    docs = documents([(1, None, None, None), (2, "", None, None), (3, "12 34 -- _", None, None), (4, "one two", None, None)])
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", model.predict(docs.text).alias("p")).collect()}
    assert [found[i]["lang"] for i in (1, 2, 3)] == ["und"] * 3
    assert found[4]["lang"] in ("de", "en")
    untaught = language.train(documents([]))
    assert {r[0]["lang"] for r in docs.select(untaught.predict(docs.text)).collect()} == {"und"}


RULES = (UrlRule("allow", "com/"), UrlRule("block", "ads.com/"), UrlRule("block", "org/x/"), UrlRule("allow", "www.shop.org/x/"))


def test_longest_rule_wins(spark):
    urls = ["http://a.com/q", "HTTPS://Ads.COM/", "http://my.ads.com/x?y=1", "http://badads.com/", "http://shop.org/x/1",
            "https://www.shop.org/x/1#t", "http://www.shop.org/y", "ftp://a.com", "a.com/x", None, "http://a.com?u=http://ads.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = {r["page_id"]: r for r in judge(pages, RULES).collect()}
    assert [rows[i]["rule"] for i in range(11)] == ["com/", "ads.com/", "ads.com/", "com/", "org/x/", "www.shop.org/x/", None,
                                                    None, None, None, None]
    assert (rows[2]["host"], rows[2]["path"]) == ("my.ads.com", "/x")
    assert (rows[7]["host"], rows[7]["path"]) == ("a.com", "")
    assert (rows[9]["host"], rows[9]["path"], rows[8]["host"]) == ("", "", "")
    assert {r["verdict"] for r in rows.values()} <= {"allow", "block"}


def test_urls_without_rules_follow_the_examples(spark):
    # invented hosts: long, hyphenated names with digits are blocked by rule, short ones allowed
    good = [(i, f"http://site{'abcdefgh'[i % 8]}.com/news/{i}") for i in range(200)]
    bad = [(1000 + i, f"http://win-big-{i}-now-{i * 7}.ads.com/go?a={i}&b=2&c=3") for i in range(200)]
    fresh = [(5000 + i, f"http://win-more-{i}-now-{i * 3}.info/go?a={i}&b=2&c=3") for i in range(20)] + [
        (6000 + i, f"http://sitez.info/news/{i}") for i in range(20)]
    pages = spark.createDataFrame(good + bad + fresh, "page_id bigint, url string")
    rows = {r["page_id"]: r["verdict"] for r in judge(pages, RULES).collect()}
    assert all(rows[i] == "block" for i, _ in fresh[:20]) and all(rows[i] == "allow" for i, _ in fresh[20:])


def test_an_examples_own_label_does_not_show_in_its_rates(spark):
    rows = spark.createDataFrame([(f"http://{i}.com", "com", f"{i}.com", float(i % 2)) for i in range(40)],
                                 "url string, suffix string, domain string, label double")
    found = _with_rates_of_others(rows).collect()
    assert {r.domain_blocked for r in found} == {0.5}
    for r in found:
        others = [o.label for o in found if o.fold != r.fold]
        assert abs(r.suffix_blocked - (sum(others) + 1) / (len(others) + 2)) < 1e-12


def test_urls_odd_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.net/", "kept"), (1, None, "kept")], "page_id bigint, url string, label string")
    assert [(r["verdict"], r["label"]) for r in judge(pages, RULES).collect()] == [("allow", "kept")] * 2
    assert judge(pages.limit(0), RULES).count() == 0


def test_training_rows_stay_bounded_when_many_texts_share_a_key(spark):
    docs = spark.createDataFrame([(1, f"copy {i}") for i in range(50)] + [(2, "other"), (None, "no key"), (3, None)],
                                 "doc_id BIGINT, text STRING")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 0), (3, 1)], "doc_id BIGINT, toxic INT")
    for most, want in ((10, 10), (1000, 101)):
        assert toxicity.training_rows(docs, labels, most, "doc_id", "text", "toxic", 42).count() == want
