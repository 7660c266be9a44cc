"""Hourly series: repair, gap listing and profiles, for a table of many series.

Input rows are ``(series_id, ts, value, seq)`` readings.  Every operator is
keyed by ``series_id`` and keeps ordered work inside bounded (series, month)
buckets, so one very long series is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordering import nearest_known, with_positions

KEY = "series_id"
HOUR_SECONDS = 3600


def hour_index(ts: str = "ts"):
    """Whole hours since the epoch: the grid position of an hourly stamp."""
    return F.floor(F.unix_seconds(F.col(ts)) / HOUR_SECONDS)


def clean_readings(raw: DataFrame) -> DataFrame:
    """NaN as NULL, on-the-hour stamps only, and one reading per (series, hour):
    the one ingested first (smallest ``seq``).  Exact repeats collapse."""
    on_hour = raw.where(F.col("ts") == F.date_trunc("hour", F.col("ts")))
    value = F.when(F.isnan("value"), None).otherwise(F.col("value"))
    first = F.min(F.struct(F.col("seq"), value.alias("value")))
    return on_hour.groupBy(KEY, "ts").agg(first.getField("value").alias("value"))


def hourly_grid(bounds: DataFrame, start: str = "first_ts", end: str = "last_ts") -> DataFrame:
    """One row per series and hour from ``start`` to ``end`` inclusive.

    Days are generated first and hours second, so no single array holds a
    whole long span at hourly resolution.
    """
    days = bounds.select(
        KEY,
        start,
        end,
        F.explode(
            F.sequence(F.date_trunc("day", F.col(start)), F.date_trunc("day", F.col(end)), F.expr("INTERVAL 1 DAY"))
        ).alias("day"),
    )
    hours = days.select(
        KEY, start, end, "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h")
    ).withColumn("ts", F.timestamp_seconds(F.unix_seconds("day") + F.col("_h") * HOUR_SECONDS))
    return hours.where((F.col("ts") >= F.col(start)) & (F.col("ts") <= F.col(end))).select(KEY, "ts")


def regular_hours(raw: DataFrame) -> DataFrame:
    """Cleaned readings on a complete hourly grid from each series' first to
    last kept stamp; missing hours carry a NULL ``value``."""
    kept = clean_readings(raw)
    bounds = kept.groupBy(KEY).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return hourly_grid(bounds).join(kept, on=[KEY, "ts"], how="left")


def repair_hourly(raw: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Complete, filled and clipped hourly series.

    Gaps (missing hours or NULL values) take the last earlier known value;
    leading gaps take the first known value; a series without any value stays
    NULL.  Values outside ``[lo, hi]`` are clamped.  Columns: series_id, ts,
    value, filled, clipped.
    """
    grid = regular_hours(raw).withColumn("_month", F.date_trunc("month", "ts"))
    filled = nearest_known(grid, [KEY], "ts", "value", "_month", "_ffill", "forward")
    first_known = grid.groupBy(KEY).agg(
        F.min(F.when(F.col("value").isNotNull(), F.struct("ts", "value"))).getField("value").alias("_first")
    )
    v = F.coalesce(F.col("_ffill"), F.col("_first"))
    return (
        filled.join(first_known, on=KEY, how="left")
        .select(
            KEY,
            "ts",
            F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v).alias("value"),
            F.col("value").isNull().alias("filled"),
            ((v < lo) | (v > hi)).alias("_clip"),
        )
        .select(KEY, "ts", "value", "filled", F.coalesce(F.col("_clip"), F.lit(False)).alias("clipped"))
    )


def interpolate_hourly(raw: DataFrame) -> DataFrame:
    """Gaps filled by straight lines between neighbouring known values, by row
    position on the hourly grid; leading and trailing gaps keep the nearest
    known value.  No clipping.  Columns: series_id, ts, value, filled."""
    grid = regular_hours(raw).withColumn("_month", F.date_trunc("month", "ts")).withColumn(
        "_known", F.when(F.col("value").isNotNull(), F.struct(F.col("ts").alias("t"), F.col("value").alias("v")))
    )
    prev = nearest_known(grid, [KEY], "ts", "_known", "_month", "_prev", "forward")
    both = nearest_known(prev, [KEY], "ts", "_known", "_month", "_next", "backward")
    t = F.unix_seconds("ts")
    t0, v0 = F.unix_seconds(F.col("_prev.t")), F.col("_prev.v")
    t1, v1 = F.unix_seconds(F.col("_next.t")), F.col("_next.v")
    line = v0 + (v1 - v0) * (t - t0) / (t1 - t0)
    value = (
        F.when(F.col("value").isNotNull(), F.col("value"))
        .when(F.col("_prev").isNull(), v1)
        .when(F.col("_next").isNull(), v0)
        .otherwise(line)
    )
    return both.select(KEY, "ts", value.alias("value"), F.col("value").isNull().alias("filled"))


def missing_hours(raw: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Hours in ``[start, end]`` with no reading stamped exactly on them, for
    every series with at least one reading.  A NULL or NaN reading still makes
    its hour present."""
    bounds = raw.select(KEY).distinct().select(
        KEY, F.lit(start).cast("timestamp").alias("first_ts"), F.lit(end).cast("timestamp").alias("last_ts")
    )
    present = raw.where((F.col("ts") >= F.lit(start)) & (F.col("ts") <= F.lit(end))).select(KEY, "ts")
    return hourly_grid(bounds).join(present, on=[KEY, "ts"], how="left_anti")


def quality_profile(raw: DataFrame) -> DataFrame:
    """Row, missing and zero counts with shares, value range and time span of
    raw readings per series; every row counts, repeats included."""
    missing = F.col("value").isNull() | F.isnan("value")
    good = F.when(~missing, F.col("value"))
    return raw.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(F.col("value") == 0).alias("n_zero"),
        F.min(good).alias("min_value"),
        F.max(good).alias("max_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ).select(
        KEY,
        "n_rows",
        "n_missing",
        (F.col("n_missing") * 100.0 / F.col("n_rows")).alias("missing_pct"),
        "n_zero",
        (F.col("n_zero") * 100.0 / F.col("n_rows")).alias("zero_pct"),
        "min_value",
        "max_value",
        "first_ts",
        "last_ts",
    )


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles per key: position ``(n - 1) p`` among the
    sorted values, counted from 0.  Exact, via a distributed sort, so a hot key
    never has to fit in one task's memory.  Returns keys plus one column per
    entry of ``probs``."""
    vals = df.where(F.col(value).isNotNull()).select(*keys, value)
    counts = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    ranked = with_positions(vals, keys, [value], "_pos").join(counts, on=keys)
    picks = []
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        picks += [
            F.max(F.when(F.col("_pos") == lo, F.col(value))).alias(f"_{name}_lo"),
            F.max(F.when(F.col("_pos") == hi, F.col(value))).alias(f"_{name}_hi"),
            F.first(h - lo).alias(f"_{name}_w"),
        ]
    wanted = None
    for p in probs.values():
        h = (F.col("_n") - 1) * F.lit(p)
        cond = (F.col("_pos") == F.floor(h)) | (F.col("_pos") == F.ceil(h))
        wanted = cond if wanted is None else wanted | cond
    agg = ranked.where(wanted).groupBy(*keys).agg(*picks)
    return agg.select(
        *keys,
        *[
            (F.col(f"_{n}_lo") + (F.col(f"_{n}_hi") - F.col(f"_{n}_lo")) * F.col(f"_{n}_w")).alias(n)
            for n in probs
        ],
    )


def describe_series(repaired: DataFrame) -> DataFrame:
    """Count, span, distinct years, mean, sample std, min, quartiles and max of
    the non-null values of each series; an all-NULL series gives n = 0."""
    known = repaired.where(F.col("value").isNotNull())
    stats = repaired.groupBy(KEY).agg(
        F.count("value").alias("n"),
        F.min(F.when(F.col("value").isNotNull(), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("value").isNotNull(), F.col("ts"))).alias("last_ts"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.year("ts"))).alias("n_years"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = exact_quantiles(known, [KEY], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return stats.join(quarts, on=KEY, how="left").select(
        KEY, "n", "first_ts", "last_ts", "n_years", "mean", "std", "min", "q1", "median", "q3", "max"
    )


def calendar_profile(repaired: DataFrame) -> DataFrame:
    """Mean value per series by year, by month of year and by hour of day, in
    one scan: each row is tagged with its three (grain, bucket) pairs."""
    tags = F.array(
        F.struct(F.lit("year").alias("grain"), F.year("ts").alias("bucket")),
        F.struct(F.lit("month").alias("grain"), F.month("ts").alias("bucket")),
        F.struct(F.lit("hour").alias("grain"), F.hour("ts").alias("bucket")),
    )
    return (
        repaired.where(F.col("value").isNotNull())
        .select(KEY, "value", F.inline(tags))
        .groupBy(KEY, "grain", "bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"))
    )


def weekly_profile(repaired: DataFrame) -> DataFrame:
    """Mean value per hour of day (rows) and weekday (columns d0 = Monday .. d6)."""
    return (
        repaired.where(F.col("value").isNotNull())
        .select(KEY, F.hour("ts").alias("hour"), F.weekday("ts").alias("_wd"), "value")
        .groupBy(KEY, "hour")
        .pivot("_wd", list(range(7)))
        .agg(F.avg("value"))
        .select(KEY, "hour", *[F.col(str(d)).alias(f"d{d}") for d in range(7)])
    )


def peak_hours(repaired: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours of day with the highest mean value per series; the
    earlier hour ranks first on equal means."""
    means = (
        repaired.where(F.col("value").isNotNull())
        .groupBy(KEY, F.hour("ts").alias("hour"))
        .agg(F.avg("value").alias("mean_value"))
    )
    w = Window.partitionBy(KEY).orderBy(F.col("mean_value").desc(), F.col("hour").asc())
    return (
        means.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(KEY, F.col("rank").cast("int"), "hour", "mean_value")
    )


def daily_means(repaired: DataFrame) -> DataFrame:
    """Mean value per series and UTC calendar day with data."""
    return (
        repaired.where(F.col("value").isNotNull())
        .groupBy(KEY, F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean_value"))
    )


def sample_rows(repaired: DataFrame, n: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per series, without replacement; the seed
    fixes which.  Rows are ranked by a seeded hash of their key, and Spark cuts
    each map task's rows to the first ``n`` per series before the shuffle."""
    w = Window.partitionBy(KEY).orderBy(F.xxhash64(F.lit(seed), KEY, "ts"), "ts")
    return (
        repaired.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select(KEY, "ts", "value")
    )
