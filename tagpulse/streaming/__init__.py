"""Structured Streaming: the live job over the tweet topic.

The live job is a set of streaming queries that read the same source:

* ingest: decode messages; archive every accepted one (exactly-once file
  sink, partitioned by origin and hour); quarantine rejects; upsert tagged
  tweets into the recent-tweets store;
* first arrivals: deduplicate by tweet id with keyed state, written once to
  an exactly-once file sink that the aggregates read as their own stream;
* running totals, sliding windows and idle-expiring runs per watched tag,
  upserted after each micro-batch into versioned stores.

Keeping deduplication in its own query means every aggregate runs a single
stateful operator, and all of them share one deduplication state.
"""
