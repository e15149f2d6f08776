"""tagpulse: social-media activity around crypto assets, computed with Spark.

The package turns raw posts and the messages of a tweet topic into per-coin
mention, engagement and sentiment reports: running totals, sliding windows,
daily rollups, leaderboards and a partitioned archive for batch recomputation.

Layout:
  functions/  column expressions (keys, word-list sentiment, tokens, calendar)
  sources/    readers and writers (tables, wire and raw JSON, archive, stores)
  operators/  DataFrame -> DataFrame building blocks (mentions, totals, ...)
  plans/      complete batch jobs and reports over a folder of tables
  streaming/  the live Structured Streaming job and its stateful parts
"""

__version__ = "0.1.0"
