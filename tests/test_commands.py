"""Every command does its job on a small folder."""

import pytest

from tagpulse.__main__ import main
from tagpulse.plans.live import PROCESS_TWEET_STREAM_SQL
from tagpulse.plans.recompute import RECOMPUTE_FROM_ARCHIVE_SQL
from tagpulse.schemas import ENGAGEMENT_MEASURES
from tagpulse.sources.tables import read_table
from tagpulse.streaming.live import LiveJob

from helpers import duckdb_rows, rows_of


def test_reports_are_listed_and_shown(spark, data_dir, capsys):
    main(["list"])
    assert "coins_by_rank" in capsys.readouterr().out.split()
    main(["report", "coins_by_rank", f"{data_dir}/sf0.001", "--show", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_live_drains_landed_messages(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    main(["live", str(tmp_path / "job"), "--log", f"{tables}/tweet_log.parquet", "--watchlist", f"{tables}/watchlist.parquet"])
    job = LiveJob(spark, str(tmp_path / "job"), read_table(spark, tables, "watchlist"))
    assert rows_of(job.totals().select("hashtag", *ENGAGEMENT_MEASURES)) == duckdb_rows(tables, PROCESS_TWEET_STREAM_SQL)[1]


def test_live_needs_one_source(tmp_path):
    with pytest.raises(SystemExit):
        main(["live", str(tmp_path), "--watchlist", "coins.parquet"])


def test_produce_publishes_and_sets_aside(spark, tmp_path):
    # two lines made up for the test: a usable post and a broken one
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "lines.txt").write_text(
        '{"data": {"id": "7", "text": "hi", "created_at": "2026-02-03T10:00:00.000Z", "public_metrics": '
        '{"retweet_count": 0, "reply_count": 0, "like_count": 1, "quote_count": 0}, "entities": {"hashtags": [{"tag": "BTC"}]}}}\n'
        '{"data": {"id"\n')
    main(["produce", str(tmp_path / "job"), str(tmp_path / "landing")])
    assert spark.read.text(str(tmp_path / "job" / "topic")).count() == 1
    assert spark.read.parquet(str(tmp_path / "job" / "rejects")).count() == 1


def test_recompute_writes_batch_tables(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    main(["recompute", f"{tables}/tweet_archive.parquet", f"{tables}/watchlist.parquet", str(tmp_path / "out")])
    got = spark.read.parquet(str(tmp_path / "out" / "total_tweets_batch")).select("hashtag", *ENGAGEMENT_MEASURES)
    columns, want = duckdb_rows(tables, RECOMPUTE_FROM_ARCHIVE_SQL)
    keep = [columns.index(c) for c in got.columns]
    assert rows_of(got) == {tuple(row[i] for i in keep): n for row, n in want.items()}
