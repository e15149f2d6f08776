from collections import Counter, defaultdict

from tagpulse.llm.mixing import cycled_weights, fill_to_total, mix, repeat_rows
from tagpulse.llm.sharding import interleave


def corpus(n):
    sources = ["hot"] * 6 + ["b", "c", None]
    return [(i, " ".join(["w"] * (1 + i * 7919 % 97)), "en", sources[i % 9]) for i in range(n)]


def test_shards_hold_the_mixture(documents):
    rows = interleave(documents(corpus(997)), 7).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r["shard"]].append(r)
    assert sorted(r["doc_id"] for r in rows) == list(range(997))
    assert set(by_shard) == set(range(7))
    sizes = [len(v) for v in by_shard.values()]
    assert max(sizes) - min(sizes) <= 1
    totals = Counter(r["source"] for r in rows)
    for found in by_shard.values():
        assert sorted(r["slot"] for r in found) == list(range(len(found)))
        for source, n in Counter(r["source"] for r in found).items():
            assert abs(n - totals[source] / 7) <= 2


def test_sharding_repeats_itself_and_depends_on_the_seed(documents):
    docs = documents(corpus(200))
    place = lambda seed: {r["doc_id"]: (r["shard"], r["slot"]) for r in interleave(docs.repartition(5), 4, seed=seed).collect()}
    assert place(1) == place(1) != place(2)


def test_sharding_odd_rows(clashing, documents):
    rows = interleave(clashing, 3).collect()
    assert len(rows) == 10 and {r["key"] for r in rows} == {"kept"}
    assert sorted(Counter(r["shard"] for r in rows).values()) == [3, 3, 4]
    assert interleave(documents([]), 3).count() == 0
    assert {r["shard"] for r in interleave(documents(corpus(2)), 5).collect()} <= set(range(5))


def brute_shares(caps, weights, total):
    """Deal by weight again and again, taking back what lies above a cap."""
    amounts, left = dict.fromkeys(caps, 0.0), total
    while left > 1e-9:
        free = [s for s in caps if amounts[s] < caps[s] - 1e-9]
        if not free:
            break
        unit = left / sum(weights[s] for s in free)
        for s in free:
            amounts[s] = min(caps[s], amounts[s] + unit * weights[s])
        left = total - sum(amounts.values())
    return amounts


def test_shares_stop_at_caps(spark):
    caps, weights = {"a": 3.0, "b": 50.0, "c": 20.0, "d": 100.0}, {"a": 3.0, "b": 1.0, "c": 2.0, "d": 1.0}
    for total in (1.0, 40.0, 100.0, 173.0, 500.0):
        rows = spark.createDataFrame([(s, caps[s], weights[s], total) for s in caps], "s string, cap double, w double, t double")
        got = {r["s"]: r["amount"] for r in fill_to_total(rows, [], "cap", "w", "t").collect()}
        want = brute_shares(caps, weights, total)
        assert all(abs(got[s] - want[s]) < 1e-6 for s in caps)


def test_mixture_meets_its_targets(documents):
    docs = documents(corpus(3000))
    rows = mix(docs, cycled_weights(docs, (1, 2, 3))).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["mix"]["size"] == len(r["text"].split()) and 0 <= r["mix"]["copies"] <= 3
        sizes[r["source"]] += r["mix"]["size"]
        taken[r["source"]] += r["mix"]["size"] * r["mix"]["copies"]
        target[r["source"]] = r["mix"]["target"]
    # code-point order, null last: b 1, c 2, hot 3, null 1
    want = brute_shares({s: 3.0 * n for s, n in sizes.items()}, {"b": 1, "c": 2, "hot": 3, None: 1}, float(sum(sizes.values())))
    for source, n in want.items():
        assert abs(target[source] - n) < 1e-6 * n
        assert abs(taken[source] - n) < 0.005 * n
    again = mix(docs.repartition(7), cycled_weights(docs, (1, 2, 3))).collect()
    assert {r["doc_id"]: r["mix"] for r in rows} == {r["doc_id"]: r["mix"] for r in again}
    assert repeat_rows(mix(docs, cycled_weights(docs, (1, 2, 3)))).count() == sum(r["mix"]["copies"] for r in rows)


def test_mixing_odd_rows(clashing, documents):
    rows = mix(clashing, cycled_weights(clashing, (1, 2, 3))).collect()
    assert len(rows) == 10 and {r["size"] for r in rows} == {"kept"}
    assert all(r["mix"]["copies"] == 0 for r in rows if not (r["text"] or "").split())
    empty = documents([])
    assert mix(empty, cycled_weights(empty, (1,))).count() == 0
    silent = documents([(1, None, "en", "a"), (2, "", "en", "b")])
    assert {r["mix"]["target"] for r in mix(silent, cycled_weights(silent, (1,))).collect()} == {0.0}
