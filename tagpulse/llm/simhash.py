"""Near-duplicate documents by SimHash fingerprints and Golay-code keys."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagpulse.llm.common import arrow_column, group_key, looked_up, staged
from tagpulse.llm.components import connected_components
from tagpulse.llm.golay import decoding_tables, shared_keys

SEED = 42
#: Fingerprints compared with each other in one task; larger buckets are compared piece by piece.
PIECE = 4096


def fingerprint(text: bytes, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """SimHash of ``text`` as a bigint holding the 64 bits: A-Z are lower-cased, words are
    runs without ASCII white space, shingles are counted as often as they occur. Null is 0."""
    @arrow_column("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))
    return simhash(text)


def _keys(fingerprint: Column) -> Column:
    tables = decoding_tables()

    @arrow_column("array<bigint>")
    def golay_keys(prints: pa.Array) -> pa.Array:
        keys, held = shared_keys(prints.to_numpy(zero_copy_only=False).view(np.uint64), tables)
        ends = np.concatenate([[0], np.cumsum(held.sum(axis=1))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[held]))
    return golay_keys(fingerprint)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join what chains of ``max_bits`` or fewer differing bits join, one fewer than nodes."""
    links, rest, queue = [], np.unique(prints), []
    while len(rest) or queue:
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        node = queue.pop()
        near = np.bitwise_count((rest ^ node).view(np.uint64)) <= max_bits
        if near.any():
            links += [(int(node), int(other)) for other in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
        if not len(rest):
            break
    return links


def _verified(prints: Column, max_bits: int) -> Column:
    @arrow_column("array<struct<a:bigint,b:bigint>>")
    def verify(buckets: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in spanning_links(x.values.to_numpy(), max_bits)] for x in buckets]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
    return verify(prints)


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (``a``, ``b``) between the distinct values of column ``fingerprint`` that join
    exactly those that chains of ``max_bits`` (4 at most) or fewer differing bits join.

    Candidates share a key. A bucket of fingerprints with one key yields links
    that span its components, not its pairs. A bucket of over ``PIECE``
    fingerprints is split into pieces, and every two pieces are compared.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find differences of 4 bits or fewer")
    keyed = (distinct.select("fingerprint", F.explode(_keys(F.col("fingerprint"))).alias("sided"))
                     .select("fingerprint", F.shiftright("sided", 2).alias("key"), F.col("sided").bitwiseAND(3).alias("side")))
    bucket = Window.partitionBy("key")
    shared = (keyed.withColumns({"n": F.count(F.lit(1)).over(bucket), "low_side": F.min("side").over(bucket),
                                 "high_side": F.max("side").over(bucket)})
                   .where("n > 1 and (high_side = 2 or low_side < high_side)"))
    pieces = F.ceil(F.col("n") / PIECE)
    dealt = (shared.withColumn("pieces", pieces)
                   .withColumn("piece", F.pmod(F.xxhash64("fingerprint"), F.col("pieces")))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))
    buckets = (dealt.groupBy("key", F.least("piece", "other").alias("low"), F.greatest("piece", "other").alias("high"))
                    .agg(F.collect_list("fingerprint").alias("prints")))
    return buckets.select(F.explode(_verified(F.col("prints"), max_bits)).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """The near-duplicate group of every row of ``docs``.

    Texts are linked if their fingerprints differ in ``max_bits`` or fewer
    bits; chains of links form a group. Equal fingerprints are compared once,
    however many rows share them. Returns ``key``, ``text_hash``,
    ``fingerprint`` and ``first``: the group's smallest (key is null, key, text
    hash), so that a group has a null first key only if it has no other. Empty
    and null texts have fingerprint 0 and are linked like others.
    """
    rows = staged(docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("text_hash"),
                              fingerprints(docs[text], shingle).alias("fingerprint")), "fingerprints")
    first = F.min(F.struct(F.col("key").isNull().alias("unknown"), "key", "text_hash")).alias("first")
    distinct = staged(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    joined = connected_components(fingerprint_links(distinct, max_bits))
    members = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    groups = members.groupBy("component").agg(F.min("first").alias("first"))
    labels = staged(looked_up(members.select("fingerprint", "component"), groups, "component", spread_by="fingerprint").drop("component"), "groups")
    return rows.join(labels, "fingerprint")


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
               max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Of rows equal in key and text one stays.
    """
    kept = (near_duplicates(docs, key, text, shingle, max_bits)
            .select(group_key(F.col("first.key")).alias("_key"), F.col("first.text_hash").alias("_hash")).distinct())
    rows = docs.select(F.struct("*").alias("row"), group_key(docs[key]).alias("_key"),
                       F.xxhash64(docs[text]).alias("_hash"))
    copy = F.row_number().over(Window.partitionBy("_key", "_hash").orderBy("_key"))
    return rows.join(kept, ["_key", "_hash"], "left_semi").withColumn("_copy", copy).where("_copy = 1").select("row.*")
