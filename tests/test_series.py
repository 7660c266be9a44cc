"""Series jobs against direct SQL statements of the same results, plus small
hand-built cases for the fill, interpolation and scoring rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck_query
from tidewater.operators import series as sr
from tidewater.plans import series_jobs as sj
from tidewater.plans import series_sql as q

CASES = [
    (sj.repair_hourly_series, q.REPAIRED_SERIES_SQL, ["series_id", "ts"]),
    (sj.raw_quality_profile, q.RAW_QUALITY_PROFILE_SQL, ["series_id"]),
    (sj.describe_repaired_series, q.DESCRIBE_REPAIRED_SERIES_SQL, ["series_id"]),
    (sj.daily_means, q.DAILY_MEANS_SQL, ["series_id", "day"]),
    (sj.calendar_profile, q.CALENDAR_PROFILE_SQL, ["series_id", "grain", "bucket"]),
    (sj.weekly_profile, q.WEEKLY_PROFILE_SQL, ["series_id", "hour"]),
    (sj.peak_hours, q.PEAK_HOURS_SQL, ["series_id", "rank"]),
    (sj.missing_hours, q.MISSING_HOURS_SQL, ["series_id", "ts"]),
    (sj.interpolate_gaps, q.INTERPOLATE_GAPS_SQL, ["series_id", "ts"]),
    (sj.persistence_backtest, q.PERSISTENCE_BACKTEST_SQL, ["series_id", "period", "horizon"]),
    (sj.forecast_scoring_run, q.PERSISTENCE_BACKTEST_SQL, ["series_id", "period", "horizon"]),
    (sj.persistence_errors_by_segment, q.PERSISTENCE_ERRORS_BY_SEGMENT_SQL, ["series_id", "segmentation", "segment"]),
    (sj.forecast_error_histogram, q.FORECAST_ERROR_HISTOGRAM_SQL, ["series_id", "bin"]),
    (sj.value_autocorrelation, q.VALUE_AUTOCORRELATION_SQL, ["series_id", "lag"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_job_matches_sql(spark, scale, job, sql, keys):
    root = data_dir(scale)
    got = job(spark, root).toPandas()
    want = duck_query(root, sql)
    assert_same_rows(got, want, keys, rel=1e-7, abs_tol=1e-9)


def test_wide_csv_round_trip_equals_repaired_rows(spark, sf0001):
    got = sj.read_wide_series_csv_job(spark, sf0001).toPandas()
    want = duck_query(sf0001, f"SELECT series_id, ts, value FROM ({q.REPAIRED_SERIES_SQL}) WHERE value IS NOT NULL")
    assert_same_rows(got, want, ["series_id", "ts"], rel=0, abs_tol=0)


def _hours(spark, values, series="s", start=dt.datetime(2022, 1, 1)):
    rows = [(series, start + dt.timedelta(hours=i), v, i + 1) for i, v in enumerate(values) if v != "skip"]
    return spark.createDataFrame(rows, "series_id string, ts timestamp, value double, seq long")


def test_fill_then_clip(spark):
    raw = _hours(spark, [None, 0.2, "skip", 1.4, -0.1])
    got = [r.value for r in sr.repair_hourly(raw).orderBy("ts").collect()]
    assert got == [0.2, 0.2, 0.2, 1.0, 0.0]


def test_repair_keeps_first_ingested_and_drops_off_hour(spark):
    t = dt.datetime(2022, 1, 1)
    raw = spark.createDataFrame(
        [("s", t, 0.5, 1), ("s", t, 0.9, 7), ("s", t + dt.timedelta(minutes=30), 0.7, 2),
         ("s", t + dt.timedelta(hours=1), float("nan"), 3)],
        "series_id string, ts timestamp, value double, seq long",
    )
    got = sr.repair_hourly(raw).orderBy("ts").collect()
    assert [(r.value, r.filled) for r in got] == [(0.5, False), (0.5, True)]


def test_fill_crosses_month_buckets(spark):
    start = dt.datetime(2022, 1, 31, 22)
    raw = _hours(spark, [0.3] + [None] * 30 + [0.6], start=start)
    got = sr.repair_hourly(raw).orderBy("ts").collect()
    assert [r.value for r in got] == [0.3] * 31 + [0.6]


def test_interpolation_by_position(spark):
    raw = _hours(spark, [None, 0.2, None, None, 0.8, None])
    got = [round(r.value, 12) for r in sr.interpolate_hourly(raw).orderBy("ts").collect()]
    assert got == [0.2, 0.2, 0.4, 0.6, 0.8, 0.8]


def test_quartiles_and_shape(spark):
    raw = _hours(spark, [1.0, 2.0, 3.0, 10.0])
    stats = sr.describe_series(raw.withColumn("value", F.col("value"))).collect()[0]
    assert stats.q1 == pytest.approx(1.75)
    pairs = raw.select("series_id", "ts", F.col("value").alias("actual"), F.lit(0.0).alias("forecast"))
    shape = pairs.groupBy().agg(F.skewness("actual"), F.kurtosis("actual")).collect()[0]
    assert shape[0] == pytest.approx(1.018234, abs=1e-6)
    assert shape[1] == pytest.approx(-0.7696, abs=1e-4)


def test_normal_quantile_matches_python(spark):
    from statistics import NormalDist

    from tidewater.functions.stats import normal_quantile

    ps = [1e-10, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert g == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_qq_and_sample_exact_counts(spark, sf001):
    qq = sj.error_qq_points(spark, sf001)
    n = qq.count()
    assert qq.select(F.max("i")).first()[0] == n
    srt = [r.sample for r in qq.orderBy("i").collect()]
    assert srt == sorted(srt)
    sample = sj.sample_series_rows(spark, sf001)
    assert sample.count() == 5000
    assert sample.distinct().count() == 5000
    again = sj.sample_series_rows(spark, sf001)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
