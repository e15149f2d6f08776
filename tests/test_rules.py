"""Filter rules: what their text means, and which documents meet them. All posts and rules are made up for the tests."""

import json
import random

import pytest

from tagpulse.operators.rules import Rule, coin_rules, matching_rules, parse_rule, rule_index
from tagpulse.plans import raw_stream
from tagpulse.sources import raw
from tagpulse.sources.tables import read_table

TERMS = ["#a", "#B", "#c", "#d", "$a", "lang:en", "lang:de", "has:hashtags", "has:cashtags", "is:retweet", "moon", "Sun"]


def some_rule(draw, depth):
    """A random rule as text, and a function that says whether a set of terms meets it."""
    kind = draw.choice(["term", "or", "and", "not"]) if depth else "term"
    if kind == "term":
        term = draw.choice(TERMS)
        key = term if term.startswith("lang:") else term.lower()
        return term, lambda met: key in met
    parts = [some_rule(draw, depth - 1) for _ in range(1 if kind == "not" else draw.choice([2, 3]))]
    texts, tests = [f"({text})" for text, _ in parts], [test for _, test in parts]
    if kind == "not":
        return f"-{texts[0]}", lambda met: not tests[0](met)
    if kind == "or":
        return " OR ".join(texts), lambda met: any(test(met) for test in tests)
    return " ".join(texts), lambda met: all(test(met) for test in tests)


def documents(spark, posts):
    lines = []
    for tags, cashtags, lang, retweet, text in posts:
        data = {"id": "1", "lang": lang, "text": text, "entities": {"hashtags": [{"tag": t} for t in tags], "cashtags": [{"tag": t} for t in cashtags]}}
        lines.append(json.dumps({"data": data | ({"referenced_tweets": [{"type": "retweeted", "id": "2"}]} if retweet else {})}))
    return raw.documents(raw.parse_lines(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")))


def met_terms(tags, cashtags, lang, retweet, text):
    return ({f"#{t.lower()}" for t in tags} | {f"${t.lower()}" for t in cashtags} | {f"lang:{lang}"} | set((text or "").lower().split())
            | ({"has:hashtags"} if tags else set()) | ({"has:cashtags"} if cashtags else set()) | ({"is:retweet"} if retweet else set()))


def test_thousands_of_rules_equal_checking_each_alone(spark):
    draw = random.Random(9)
    posts = [(draw.sample("AbcD", draw.choice([0, 0, 1, 2])), draw.sample("Ax", draw.choice([0, 1])), draw.choice(["en", "de", "EN", None]),
              draw.random() < 0.3, draw.choice([None, "", "to the MOON now", "sun and moon"])) for _ in range(60)]
    rules = {f"rule {i}": some_rule(draw, draw.choice([1, 2, 3])) for i in range(2_000)}
    found = {r.line_id: r.labels for r in matching_rules(documents(spark, posts), [Rule(label, text) for label, (text, _) in rules.items()]).collect()}
    for i, post in enumerate(posts):
        assert found[i] == sorted(label for label, (_, test) in rules.items() if test(met_terms(*post)))


def test_blanks_bind_closer_than_or():
    assert parse_rule("#a #b OR #c") == parse_rule("(#a #b) OR #c") != parse_rule("#a (#b OR #c)")
    assert parse_rule("-(#a OR #b)") == parse_rule("-#a -#b")


@pytest.mark.parametrize("text", ["", "#a OR", "(#a", "#a)", "()", "is:liked", " ".join(f"(#a{i} #b{i} OR #c{i} #d{i})" for i in range(11))])
def test_rules_that_cannot_be_used_are_refused(text):
    with pytest.raises(ValueError):
        parse_rule(text)


def test_rules_are_found_by_their_rarest_terms():
    index = rule_index([Rule("x", "has:hashtags lang:en (#a OR #b)"), Rule("y", "-is:retweet -#a")])
    assert [(term, label) for term, label, _ in index] == [("#a", "x"), ("#b", "x"), ("", "y")]


def test_coin_rules_fill_up_by_rank_and_equal_their_text(spark):
    rows = [("b", " ETH ", 2), ("a", "btc", 1), ("c", "btc", 2), ("d", "x" * 600, 3), ("e", None, 4), ("f", "sol", 5)]
    watchlist = spark.createDataFrame(rows, "coin_id string, ticker string, market_cap_rank int")
    rules = coin_rules(watchlist)
    end = "has:hashtags lang:en -is:retweet"
    assert [(r.label, r.text) for r in rules] == [
        ("coin 0", f"(#btc OR #ETH OR #btc) {end}"), ("coin 1", f"(#{'x' * 600}) {end}"), ("coin 2", f"(#sol) {end}")]
    assert all(list(rule.alternatives) == parse_rule(rule.text) for rule in rules)


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_labels_are_filled_exactly_where_the_filter_keeps_a_post(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    labelled = {r.line_id for r in raw_stream.match_rules(spark, d).where("size(labels) > 0").collect()}
    assert labelled == {r.line_id for r in raw_stream.filter_by_rule(spark, d).collect()}
    assert all(len(rule.text) <= 508 for rule in coin_rules(read_table(spark, d, "watchlist")))
