"""Filter rules of the post stream: written as text, matched to documents by an index of their terms.

A rule such as ``(#btc OR #eth) lang:en -is:retweet`` combines terms: blanks
mean "and" and bind closer than ``OR``, ``-`` negates a term or a group in
parentheses. Terms are ``#tag``, ``$cashtag``, ``lang:xx``, ``has:hashtags``,
``has:cashtags``, ``is:retweet`` and plain words of the text, in any case.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.keys import strip_space, tag_key
from tagpulse.sources.raw import cashtag_tags, hashtag_tags, not_retweet

TOKEN = re.compile(r"-?\(|\)|[^\s()]+")
FLAGS = ("has:hashtags", "has:cashtags", "is:retweet")
#: The stream accepts rules of up to 512 characters; some are left for later changes.
MOST_CHARS = 508
MOST_ALTERNATIVES = 1000
COIN_CONDITIONS = "has:hashtags lang:en -is:retweet"

#: Terms of which one at least is present, or one of the negated absent.
Group = frozenset[tuple[str, bool]]
#: Groups that must all hold. A rule is met if one of its alternatives is.
Alternative = tuple[Group, ...]


def _any_of(parts: list[list[Alternative]]) -> list[Alternative]:
    """One group for all parts that are a single group, so that long lists of tags stay short."""
    plain = [part for part in parts if len(part) == 1 and len(part[0]) == 1]
    merged = [(frozenset().union(*[part[0][0] for part in plain]),)] if plain else []
    return merged + [alternative for part in parts if part not in plain for alternative in part]


def _all_of(parts: list[list[Alternative]]) -> list[Alternative]:
    found: list[Alternative] = [()]
    for part in parts:
        if len(found) * len(part) > MOST_ALTERNATIVES:
            raise ValueError(f"a rule has over {MOST_ALTERNATIVES} alternatives; split it")
        found = [a + b for a, b in product(found, part)]
    return found


def _term(token: str) -> str:
    kind, colon, _ = token.partition(":")
    if kind == "lang":
        return token
    if colon and kind in ("has", "is") and token not in FLAGS:
        raise ValueError(f"unknown term {token!r}")
    return token.lower()


def parse_rule(text: str) -> list[Alternative]:
    """The alternatives that ``text`` allows."""
    tokens = TOKEN.findall(text)

    def either(negated: bool) -> list[Alternative]:
        parts = [both(negated)]
        while tokens and tokens[0] == "OR":
            tokens.pop(0)
            parts.append(both(negated))
        return parts[0] if len(parts) == 1 else (_all_of if negated else _any_of)(parts)

    def both(negated: bool) -> list[Alternative]:
        parts = []
        while tokens and tokens[0] not in ("OR", ")"):
            token = tokens.pop(0)
            if token in ("(", "-("):
                parts.append(either(negated != (token == "-(")))
                if not tokens:
                    raise ValueError(f"a parenthesis is open in {text!r}")
                tokens.pop(0)
            else:
                minus = token.startswith("-") and len(token) > 1
                parts.append([(frozenset({(_term(token[minus:]), minus == negated)}),)])
        if not parts:
            raise ValueError(f"a term is missing in {text!r}")
        return parts[0] if len(parts) == 1 else (_any_of if negated else _all_of)(parts)

    found = either(False)
    if tokens:
        raise ValueError(f"a parenthesis is closed twice in {text!r}")
    return found


@dataclass(frozen=True)
class Rule:
    """A rule and the label that documents meeting it get. ``alternatives`` follow from the text unless given."""

    label: str
    text: str
    alternatives: tuple[Alternative, ...] = ()

    def allowed(self) -> Iterable[Alternative]:
        return self.alternatives or parse_rule(self.text)


def coin_rules(watchlist: DataFrame, most_chars: int = MOST_CHARS) -> list[Rule]:
    """Rules for English posts, other than retweets, that name a watched ticker as a hashtag.

    Tickers are taken by market rank, as many per rule as fit into
    ``most_chars``, one at least. The rules go to the stream's interface, which
    accepts a limited number, so they are built in one place.
    """
    ticker = strip_space("ticker")
    rows = (watchlist.where("ticker is not null").orderBy("market_cap_rank", "coin_id")
                     .select(ticker.alias("ticker"), tag_key(ticker).alias("tag")).collect())
    conditions = parse_rule(COIN_CONDITIONS)

    def written(members: list) -> str:
        return f"({' OR '.join('#' + row['ticker'] for row in members)}) {COIN_CONDITIONS}"
    parts: list[list] = []
    for row in rows:
        if parts and len(written([*parts[-1], row])) <= most_chars:
            parts[-1].append(row)
        else:
            parts.append([row])
    return [Rule(f"coin {i}", written(part), tuple(_all_of([[(frozenset((f"#{row['tag']}", True) for row in part),)], conditions])))
            for i, part in enumerate(parts)]


def _with_terms(docs: DataFrame, with_words: bool) -> DataFrame:
    """``line_id``, ``tweet_id`` and all ``terms`` that each document meets, an empty one included."""
    data = F.col("doc.data")
    fields = {"tweet_id": data["id"], "lang": data["lang"], "hashtags": hashtag_tags(), "cashtags": cashtag_tags(), "retweet": ~not_retweet()}
    if with_words:
        fields["text"] = data["text"]
    # a one-row generator reads each field from its document once, however often the terms use it
    read = docs.select("line_id", F.explode(F.array(F.struct(*[field.alias(name) for name, field in fields.items()]))).alias("_post")).select("line_id", "_post.*")

    def marked(mark: str, tags: str) -> Column:
        return F.transform(tags, lambda tag: F.concat(F.lit(mark), tag_key(tag)))
    flags = zip(FLAGS, (F.size("hashtags") > 0, F.size("cashtags") > 0, F.col("retweet")))
    single = F.array(F.lit(""), F.concat(F.lit("lang:"), "lang"), *[F.when(met, flag) for flag, met in flags])
    parts = [marked("#", "hashtags"), marked("$", "cashtags"), single]
    if with_words:
        parts.append(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"))
    return read.select("line_id", "tweet_id", F.array_distinct(F.array_compact(F.concat(*parts))).alias("terms"))


def _breadth(group: Group) -> tuple[bool, bool, int]:
    """Sorts groups by how few documents they are likely to fit; those that absence can meet come last."""
    return not all(wanted for _, wanted in group), any(":" in term for term, _ in group), len(group)


def rule_index(rules: Iterable[Rule]) -> list[tuple[str, str, list[tuple[list[str], list[str]]]]]:
    """Term, label and what else must hold, for each term by which a rule is found.

    A document can only meet an alternative if it has a term of each of its
    groups, so the terms of the rarest group are enough to find it. Alternatives
    that need no term are found by the empty one, which every document has.
    """
    index = []
    for rule in rules:
        for alternative in rule.allowed():
            found_by, *rest = sorted(alternative, key=_breadth)
            if not all(wanted for _, wanted in found_by):
                found_by, rest = frozenset({("", True)}), alternative
            groups = [(sorted(t for t, wanted in group if wanted), sorted(t for t, wanted in group if not wanted)) for group in rest]
            index += [(term, rule.label, groups) for term, _ in sorted(found_by)]
    return index


def matching_rules(docs: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """``line_id``, ``tweet_id`` and the sorted distinct ``labels`` of the rules that each document meets.

    Documents are joined once with the index of all rules' terms, so the cost
    follows the rules that share a rare term with a document, not their number.
    """
    index = rule_index(rules)
    table = docs.sparkSession.createDataFrame(
        index, "term string, label string, rest array<struct<present:array<string>,absent:array<string>>>")
    plain = any(not re.match(r"[#$]|lang:|$", term) and term not in FLAGS
                for term in {term for found_by, _, rest in index for term in [found_by, *[t for group in rest for side in group for t in side]]})
    met = F.forall("rest", lambda group: F.arrays_overlap(group["present"], F.col("terms"))
                   | (F.size(F.array_except(group["absent"], F.col("terms"))) > 0))
    return (_with_terms(docs, plain).withColumn("term", F.explode("terms")).join(table, "term", "left")
                 .select("line_id", "tweet_id", F.when(met, F.col("label")).alias("label"))
                 .groupBy("line_id").agg(F.first("tweet_id").alias("tweet_id"), F.sort_array(F.collect_set("label")).alias("labels")))
