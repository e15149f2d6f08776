"""Side tables of the archive: same answers as the archive gives, from less of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagpulse.operators.asof import with_nearest
from tagpulse.plans import indexed
from tagpulse.plans.archive_reports import engagement_between, top_watched_tag
from tagpulse.sources import indexes
from tagpulse.sources.tables import read_archive_path, read_table

from helpers import duckdb_rows, rows_of


def rows_scanned(df):
    """Rows that the file scans of ``df`` gave out."""
    df.collect()
    scans, plans = [], [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
        elif name.endswith("QueryStageExec"):
            plans.append(plan.plan())
        else:
            if name == "FileSourceScanExec":
                scans.append(plan.metrics().apply("numOutputRows").value())
            children = plan.children()
            plans += [children.apply(i) for i in range(children.size())]
    assert scans
    return sum(scans)


def test_a_search_reads_only_entries_of_its_tag(spark, data_dir, tmp_path):
    d = f"{data_dir}/sf0.01"
    archive = read_table(spark, d, "tweet_archive")
    indexes.write_tag_index(archive, str(tmp_path / "tags"))
    index = spark.read.parquet(str(tmp_path / "tags"))
    tag = index.groupBy("hashtag").count().orderBy("count").first()["hashtag"]
    found = indexes.newest_entries(index, tag.upper(), 5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tag_folder" in plan and "EqualTo(hashtag" in plan
    folder = index.where(F.col("hashtag") == tag).first()["tag_folder"]
    assert 0 < found.count() <= rows_scanned(found) <= index.where(F.col("tag_folder") == folder).count() < 0.5 * index.count()


def test_a_lookup_skips_row_groups_without_its_ids(spark, data_dir, tmp_path):
    archive = read_table(spark, f"{data_dir}/sf0.01", "tweet_archive")
    indexes.write_lookup_archive(archive, str(tmp_path / "archive"))
    stored = read_archive_path(spark, str(tmp_path / "archive"))
    ids = [r.tweet_id for r in archive.select("tweet_id").distinct().orderBy("tweet_id").limit(400).collect()][::40] + ["0", "x"]
    found = indexes.find_tweets(stored, ids)
    assert {r.tweet_id for r in found.collect()} == set(ids) - {"0", "x"}
    assert rows_scanned(found) < 0.2 * archive.count()


@pytest.mark.parametrize("minutes", [(0, 60), (20, 40), (20, 65), (20, 500), (0, 0), (60, 20), (45, 3000)])
def test_any_interval_equals_reading_the_archive(spark, data_dir, tmp_path, minutes):
    d = f"{data_dir}/sf0.001"
    archive, watchlist = read_table(spark, d, "tweet_archive"), read_table(spark, d, "watchlist")
    indexes.write_hourly_totals(archive, str(tmp_path / "hours"))
    start, end = (dt.datetime(2026, 2, 5, 9, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=m) for m in minutes)
    found = indexes.engagement_from_hours(spark.read.parquet(str(tmp_path / "hours")), archive, watchlist, start, end)
    assert rows_of(found) == rows_of(engagement_between(spark, archive, watchlist, start, end))


def test_audience_is_close_and_newcomers_are_exact(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        d = f"{data_dir}/{folder}"
        _, exact = duckdb_rows(d, """
            WITH m AS (SELECT lower(unnest(hashtags)) AS hashtag, author_id, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM tweet_archive),
            w AS (SELECT * FROM m WHERE hashtag IN (SELECT lower(trim(ticker)) FROM watchlist)),
            d AS (SELECT hashtag, day, count(*) AS n FROM w GROUP BY ALL),
            f AS (SELECT hashtag, author_id, min(day) AS day FROM w WHERE author_id IS NOT NULL GROUP BY ALL)
            SELECT hashtag, strftime(day, '%Y-%m-%d'), n,
                   (SELECT count(DISTINCT author_id) FROM w WHERE w.hashtag = d.hashtag AND w.day BETWEEN d.day - 6 AND d.day),
                   (SELECT count(*) FROM f WHERE f.hashtag = d.hashtag AND f.day = d.day) FROM d""")
        found = {(r.hashtag, r.record_date): r for r in indexed.tag_audience(spark, d).collect()}
        assert len(found) == len(exact)
        for tag, day, n, authors, fresh in exact:
            r = found[tag, day]
            assert (r.mentions, r.new_authors) == (n, fresh) and abs(r.authors_7d - authors) <= 0.05 * authors


def test_nearest_record_before_and_after(spark):
    def at(hour):
        return dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    rows = spark.createDataFrame([("a", at(h)) for h in (0, 10, 11, 60, 100)] + [("b", at(5)), (None, at(5))], "coin string, t timestamp")
    records = spark.createDataFrame([("a", at(10), 1.0), ("a", at(60), 2.0), ("a", at(90), 3.0), ("c", at(1), 9.0)], "coin string, at timestamp, price double")
    before = with_nearest(rows, records, "coin", "t", "at", "price", "p").collect()
    after = with_nearest(rows, records, "coin", "t", "at", "price", "p", after=True).collect()
    hours = {at(h).replace(tzinfo=None): h for h in range(101)}
    assert {(hours[r.t], r.p) for r in before} == {(10, 1.0), (11, 1.0), (60, 2.0), (100, 3.0)}
    assert {(hours[r.t], r.p) for r in after} == {(0, 1.0), (10, 1.0), (11, 2.0), (60, 2.0)}
    assert top_watched_tag(spark.createDataFrame([], "coin_id string, ticker string, market_cap_rank int")) is None
