"""What the corpus reports return, and the whole pipeline, on given documents with odd rows between them."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagpulse.llm import reports
from tagpulse.llm.quality import RULES
from tagpulse.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TABLES = ("documents", "labels", "pages", "benchmark", "embeddings")


def crc(text):
    return zlib.crc32(str(text).encode())


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """The given tables with odd texts, pages and urls that were made up for these tests."""
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [None, "", " \n\t", "½ ² Ⅳ 12", "x", "word " * 20_000, "same text " * 30, "same text " * 30]
    docs = spark.createDataFrame([(10_000 + i, t, None, None, None) for i, t in enumerate(texts)],
                                 read_table(spark, f"{data_dir}/sf0.001", "documents").schema)
    pages = spark.createDataFrame([(90_000, None, None), (90_001, "no host", ""), (90_002, "HTTP://A.Example.COM/en/?x", "x" * 1000),
                                   (90_003, "ftp://example.com/en/a#b", "x" * 1000), (90_004, "x://www.example.com/en/", "x" * 999)],
                                  "page_id bigint, url string, html string")
    for name in TABLES:
        table = read_table(spark, f"{data_dir}/sf0.001", name)
        more = {"documents": docs, "pages": pages}.get(name)
        (table.unionByName(more) if more else table).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}


def by(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, folder, texts):
    rows = by(reports.sharded_documents(spark, folder))
    slots = defaultdict(list)
    for doc, r in rows.items():
        text = texts[doc]
        assert r["size"] == len((text or "").encode()) + 16 and r.text_crc32 == (None if text is None else crc(text))
        slots[r["shard"]].append(r.slot)
    assert rows.keys() == texts.keys() and set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_page_texts(spark, folder):
    rows = by(reports.page_texts(spark, folder), "page_id")
    assert len(rows) == read_table(spark, folder, "pages").count()
    assert all(r.n_chars == len(r.text) for r in rows.values()) and rows[90_000].text == rows[90_001].text == ""


@pytest.mark.parametrize("report, folds, held", [(reports.toxicity_scores, 5, 0), (reports.quality_scores, 3, 1)])
def test_scores(spark, folder, texts, report, folds, held):
    rows = by(report(spark, folder))
    assert rows.keys() == texts.keys()
    for doc, r in rows.items():
        assert r.held_out == (crc(doc) % folds == held) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_languages(spark, folder, texts):
    rows = by(reports.predicted_languages(spark, folder))
    langs = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").collect()}
    assert all(r.held_out == (crc(doc) % 4 == 2) and 0 <= r.score <= 1 for doc, r in rows.items())
    assert {doc for doc, r in rows.items() if r.lang_pred == "und"} == {
        doc for doc, text in texts.items() if not any(c.isalpha() for c in text or "")}
    known = [doc for doc in rows if rows[doc].held_out and langs[doc] and len(texts[doc] or "") > 200]
    assert sum(rows[doc].lang_pred == langs[doc] for doc in known) >= 0.9 * len(known) > 0


def test_benchmark_passages(spark, folder, texts):
    found = {(r.doc_id, r.item_id) for r in reports.benchmark_leaks(spark, folder).collect()}
    items = {r.item_id: r.text for r in read_table(spark, folder, "benchmark").collect() if r.text}
    whole = {(doc, item) for doc, text in texts.items() for item, passage in items.items() if passage in (text or "")}
    assert whole <= found and len(found) <= len(whole) + 3


def test_near_duplicates(spark, folder, texts):
    rows = by(reports.near_duplicate_groups(spark, folder))
    prints = {doc: int(r.fingerprint, 16) for doc, r in rows.items()}
    assert all(len(r.fingerprint) == 16 for r in rows.values()) and prints[10_000] == prints[10_001] == 0
    first = {doc: doc for doc in prints}
    changed = True
    while changed:
        least = {a: min(first[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
        changed, first = least != first, least
    assert {doc: r.component_id for doc, r in rows.items()} == first


def test_quality_ledger(spark, folder, texts):
    rows = by(reports.quality_ledger(spark, folder))
    for doc, r in rows.items():
        words = WORD.findall(texts[doc] or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)


def test_rule_ablations(spark, folder):
    failures = [r.failures for r in reports.quality_ledger(spark, folder).collect()]
    got = {r.rule: (r.failed, r.rejected_alone) for r in reports.rule_ablations(spark, folder).collect()}
    assert got == {rule.name: (sum(f >> bit & 1 for f in failures), failures.count(1 << bit)) for bit, rule in enumerate(RULES)}


def test_source_mixture(spark, folder, texts):
    rows = by(reports.source_mixture(spark, folder))
    sizes, targets, taken = Counter(), {}, Counter()
    for doc, r in rows.items():
        assert r["size"] == len(WORD.findall(texts[doc] or "")) and r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(r.source_size == sizes[r.source] and r.target <= 3 * r.source_size for r in rows.values())
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1
    largest = max(r["size"] for r in rows.values())
    assert all(abs(taken[s] - targets[s]) <= 3 * largest for s in sizes)


def test_url_verdicts(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    urls = {r.page_id: r.url for r in read_table(spark, folder, "pages").collect()}
    for page, r in by(reports.url_verdicts(spark, folder), "page_id").items():
        host, path = re.match(r"([^/?#]*)([^?#]*)", (urls[page] or "").partition("://")[2], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [rule for rule in rules for domain, _, start in [rule.partition("/")]
                if ("." + host).endswith("." + domain) and path.startswith("/" + start)]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == rules[rule] if rule else r.verdict in ("allow", "block")


def test_archived_pages(spark, folder):
    html = {r.page_id: (r.html or "").encode() for r in read_table(spark, folder, "pages").collect()}
    last = {}
    for page in sorted(html):
        last[html[page]] = page
    for page, r in by(reports.archived_pages(spark, folder), "page_id").items():
        data = html[page]
        original = last[data] if len(data) >= 1000 and last[data] != page else None
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if original else "response", original)


def test_vector_clusters(spark, folder):
    rows = by(reports.vector_clusters(spark, folder), "vec_id")
    assert len(rows) == read_table(spark, folder, "embeddings").count()
    assert {r.inertia for r in rows.values()} == {sum(r.distance for r in rows.values())}


def test_pipeline_from_documents_to_shards(spark, folder, texts):
    rows = corpus_pipeline.run(spark, folder)
    docs = read_table(spark, folder, "documents")
    assert rows.columns[:5] == docs.columns
    found = rows.collect()
    assert {r.doc_id for r in found} <= texts.keys() and all(r.text == texts[r.doc_id] for r in found)
    slots = Counter(r["shard"] for r in found)
    assert max(slots.values()) - min(slots.values()) <= 1
    assert 10_006 not in {r.doc_id for r in found} or 10_007 not in {r.doc_id for r in found}


def test_pipeline_without_documents(spark, folder, tmp_path):
    for name in TABLES:
        read_table(spark, folder, name).where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
