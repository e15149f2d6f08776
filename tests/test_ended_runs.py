"""Runs that the live job gives out when they end."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tagpulse.schemas import ENGAGEMENT_MEASURES
from tagpulse.sources.tables import read_table
from tagpulse.streaming.live import LiveJob
from tagpulse.streaming.runs import split_runs
from tagpulse.streaming.source import file_tweet_log

from helpers import rows_of
from test_streaming import land


def test_pieces_join_up_to_the_gap():
    assert split_runs([[10, 12, 1], [0, 5, 2], [22, 22, 1], [33, 33, 1]], 10) == [[0, 22, 4], [33, 33, 1]]


def test_each_run_is_given_once_when_it_ends(spark, data_dir, tmp_path):
    """Two restarts, and one micro-batch written a second time as after a lost driver."""
    tables_dir = f"{data_dir}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    watch = read_table(spark, tables_dir, "watchlist")
    files = land(f"{tables_dir}/tweet_log.parquet", landing, 3)
    counts = []
    for i, (path, part) in enumerate(files):
        pq.write_table(part, path)
        job = LiveJob(spark, str(tmp_path / "job"), watch)
        job.finish([job.process(file_tweet_log(spark, str(landing)))])
        job.finish([job.end_runs()])
        counts.append(job.read("ended_runs").count())
        if i == 1:
            again = f"{tmp_path}/job/mention_sums/batch_id=1"
            rows = spark.createDataFrame(spark.read.parquet(again).collect(), spark.read.parquet(again).schema)
            rows.write.mode("overwrite").parquet(again)
    assert counts == sorted(counts) and 0 < counts[0] < counts[-1]
    newest = job.read("mention_sums").agg(F.max("log_time")).first()[0]
    ended = job.runs().where(F.col("run_end") < F.lit(newest - dt.timedelta(hours=2)))
    columns = ["hashtag", "run_start", "run_end", *ENGAGEMENT_MEASURES]
    assert rows_of(job.read("ended_runs").select(columns)) == rows_of(ended.select(columns))
