import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagpulse.llm.components import connected_components
from tagpulse.llm.decontaminate import clean, coverage, with_leaks
from tagpulse.llm.golay import decoding_tables, shared_keys
from tagpulse.llm.simhash import fingerprint_links, keep_first, near_duplicates, spanning_links
from tagpulse.llm.spans import tokenized


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def near_prints(n, seed):
    """Random fingerprints, each with chains of others a few bits away."""
    draw = random.Random(seed)
    found = []
    for _ in range(n):
        x = draw.getrandbits(64)
        for _ in range(draw.choice([1, 1, 2, 6])):
            found.append(x)
            for bit in draw.sample(range(64), draw.randint(1, 6)):
                x ^= 1 << bit
    return np.unique(np.array(found, np.uint64).view(np.int64))


def test_keys_meet_at_four_bits_or_fewer():
    draw, tables = random.Random(3), decoding_tables()
    a = np.array([draw.getrandbits(64) for _ in range(4000)], np.uint64)
    flips = [sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4))) for _ in a]
    b = a ^ np.array(flips, np.uint64)
    (keys_a, held_a), (keys_b, held_b) = shared_keys(a, tables), shared_keys(b, tables)
    for x, h, y, g in zip(keys_a, held_a, keys_b, held_b):
        mine, other = set(x[h].tolist()), set(y[g].tolist())
        assert any(k in other if k & 3 == 2 else k ^ 1 in other for k in mine)


def test_links_join_what_brute_force_joins(spark, monkeypatch):
    monkeypatch.setattr("tagpulse.llm.simhash.PIECE", 3)
    prints = near_prints(300, 5)
    pairs = [(int(x), int(y)) for x in prints for y in prints[np.bitwise_count((prints ^ x).view(np.uint64)) <= 4] if x < y]
    nodes = [int(x) for x in prints]
    table = spark.createDataFrame([(n,) for n in nodes], "fingerprint bigint")
    links = [(r["a"], r["b"]) for r in fingerprint_links(table).collect()]
    assert set(map(lambda x: tuple(sorted(x)), links)) <= set(pairs)
    assert brute_components(links, nodes) == brute_components(pairs, nodes)
    assert brute_components(spanning_links(prints, 4), nodes) == brute_components(pairs, nodes)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (9, 8), (8, 9)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    nodes = {n for pair in links for n in pair} - {5}
    assert got == {n: c for n, c in brute_components(links, nodes | {5}).items() if n != 5}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_duplicate_groups(documents, odd_documents):
    draw = random.Random(2)
    base = [draw.choice("lorem ipsum dolor sit amet elit sed do tempor magna".split()) + str(draw.randint(0, 60)) for _ in range(600)]
    changed = base[:]
    changed[300] = "other"
    docs = documents([(30, " ".join(base), "en", "a"), (4, " ".join(base), "en", "b"), (9, " ".join(changed).upper(), "en", "a"),
                      (7, "something else entirely with no copy", "en", "a")])
    rows = {r["key"]: r for r in near_duplicates(docs).collect()}
    assert {k: r["first"]["key"] for k, r in rows.items()} == {30: 4, 4: 4, 9: 4, 7: 7}
    assert sorted(r["doc_id"] for r in keep_first(docs).collect()) == [4, 7]
    for r in near_duplicates(odd_documents).join(odd_documents.withColumn("text_hash", F.xxhash64("text")), "text_hash").collect():
        assert r["fingerprint"] % (1 << 64) == brute_fingerprint(r["text"])


def test_keeping_one_of_odd_rows(clashing, documents):
    kept = keep_first(clashing).collect()
    assert {r["first"] for r in kept} == {"kept"}
    # words: rows 1, 1 and the one without id are copies; null, empty and blank texts are copies of each other
    assert sorted((r["doc_id"], (r["text"] or "")[:4]) for r in kept) == [(1, "one "), (2, ""), (5, "word"), (6, "é¡ ß"), (7, "x")]
    assert keep_first(documents([])).count() == 0
    unknown = documents([(None, "a b c d", None, None), (None, "a b c d", None, None)])
    assert keep_first(unknown).count() == 1


ITEM = "Which river runs past the old mill? It is the long green one. Name its two banks and the bridge between them."


def hashes(text):
    return np.concatenate([t.hashes for t in tokenized(pa.array([text]))])


def test_coverage_counts_moved_sentences():
    parts = [s + "." for s in ITEM.replace("?", ".").split(".") if s]
    assert coverage(hashes(ITEM), hashes(ITEM.upper())) == 1
    assert coverage(hashes(ITEM), hashes("x y ".join(reversed(parts)))) == 1
    assert coverage(hashes(ITEM), hashes(parts[0])) < 0.5
    assert coverage(hashes("a a a a a a"), hashes("a a a a")) == 4 / 6
    assert coverage(hashes("one two"), hashes("zero one two three")) == 1


def test_leaks_are_found_in_whole_texts(documents, spark):
    filler = " ".join(f"w{i}" for i in range(5000))
    docs = documents([(1, f"{filler} {ITEM} {filler}", "en", "a"), (2, filler, "en", "a"), (3, ITEM[:50], "en", "a"),
                      (4, "ask: tiny item, now", "en", "a"), (5, None, None, None), (6, "", "en", "a")])
    items = spark.createDataFrame([(10, ITEM), (11, "Tiny item"), (12, None), (13, "")], "item_id bigint, text string")
    for block_bytes in (16_000_000, 50):
        found = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in with_leaks(docs, items, block_bytes=block_bytes).collect()}
        assert found == {1: [10], 2: [], 3: [], 4: [11], 5: [], 6: []}
    assert sorted(r["doc_id"] for r in clean(docs, items).collect()) == [2, 3, 5, 6]


def test_items_with_a_common_opening_equal_plain_tiling(documents, spark):
    draw = random.Random(2)
    opening = "read the following text and then answer the question below".split()

    def some(n):
        return [draw.choice("abcdefghijklmnop") + draw.choice("xyz") for _ in range(n)]
    items = [(i, " ".join(opening + some(draw.choice([2, 9, 30])))) for i in range(60)]
    texts = []
    for _ in range(40):  # made-up documents: the opening, and parts of an item in another order
        words = draw.choice(items)[1].split()
        cut = draw.randrange(len(words))
        texts.append(" ".join(some(20) + words[cut:] + opening + some(5) + words[:cut] + some(20)))
    docs = documents([(i, text, "en", "a") for i, text in enumerate(texts)])
    found = {r["doc_id"]: {x["item_id"] for x in r["leaks"]} for r in with_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    plain = {i: {item for item, words in items if coverage(hashes(words), hashes(text)) >= 0.8} for i, text in enumerate(texts)}
    assert found == plain and any(plain.values())


def test_leaks_odd_tables(clashing, documents, spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert clean(clashing, items).count() == 10
    assert clean(clashing, items).columns == clashing.columns
    assert with_leaks(documents([]), items).count() == 0
