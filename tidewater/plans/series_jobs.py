"""Wind-farm series jobs: each takes (spark, folder of raw tables) and returns
its result DataFrame.  Jobs that persist write under the session's storage
root (``spark.checkpoint.dir``) and replace earlier output whole."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import arima
from tidewater.operators import forecast as fc
from tidewater.operators import series as sr
from tidewater.session import table_path
from tidewater.sources.series_csv import read_wide_series_csv, write_wide_series_csv
from tidewater.sources.sinks import write_metrics, write_table
from tidewater.sources.tables import read_table


def raw_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "farm_output")


def repaired(spark: SparkSession, root: str) -> DataFrame:
    """The repaired hourly series, materialised once so jobs that read it
    several times do not repeat the repair."""
    return sr.repair_hourly(raw_readings(spark, root)).checkpoint(eager=True)


def test_year_forecasts(spark: SparkSession, root: str, period: str = "2022", horizon: int = 1) -> DataFrame:
    """Persistence forecasts of one period and horizon (the test-year errors)."""
    pairs = fc.persistence_forecasts(repaired(spark, root), fc.TEST_PERIODS, (horizon,))
    return pairs.where(F.col("period") == period)


def repair_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Repair every series into a complete, filled and clipped hourly table and
    write it (replacing any earlier run)."""
    out = sr.repair_hourly(raw_readings(spark, root))
    return write_table(out, table_path(spark, "repaired_series"))


def raw_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row, missing and zero counts, range and span of the raw readings."""
    return sr.quality_profile(raw_readings(spark, root))


def describe_repaired_series(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics per repaired series, also written as metric rows."""
    stats = sr.describe_series(repaired(spark, root)).checkpoint()
    write_metrics(stats, [sr.KEY], table_path(spark, "series_statistics"))
    return stats


def persistence_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Persistence scores for 2022 and its quarters at horizons 1-24 h,
    written as a metrics table."""
    pairs = fc.persistence_forecasts(repaired(spark, root))
    scores = fc.score_forecasts(pairs, [sr.KEY, "period", "horizon"]).checkpoint()
    write_metrics(scores, [sr.KEY, "period", "horizon"], table_path(spark, "persistence_scores"))
    return scores.select(
        sr.KEY, "period", F.col("horizon").cast("int"), *fc.METRIC_COLUMNS
    )


def forecast_scoring_run(spark: SparkSession, root: str) -> DataFrame:
    """The staged series run: raw profile, repair, statistics, backtest.

    Each stage writes its table before the next starts, and later stages read
    the repaired table as written.  An exception in a stage stops the run;
    every output is replaced whole, so a rerun on the same input gives the
    same tables.
    """
    raw = raw_readings(spark, root)
    write_table(sr.quality_profile(raw), table_path(spark, "run/raw_quality_profile"))
    fixed = write_table(sr.repair_hourly(raw), table_path(spark, "run/repaired_series"))
    write_metrics(sr.describe_series(fixed), [sr.KEY], table_path(spark, "run/series_statistics"))
    scores = fc.score_forecasts(fc.persistence_forecasts(fixed), [sr.KEY, "period", "horizon"]).select(
        sr.KEY, "period", F.col("horizon").cast("int"), *fc.METRIC_COLUMNS
    )
    return write_table(scores, table_path(spark, "run/persistence_scores"))


def calendar_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean value by year, month of year and hour of day per series."""
    out = sr.calendar_profile(repaired(spark, root))
    return out.select(sr.KEY, "grain", F.col("bucket").cast("int"), "n", "mean_value")


def weekly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean value per weekday and hour of day, as a 24 x 7 table per series."""
    return sr.weekly_profile(repaired(spark, root)).select(
        sr.KEY, F.col("hour").cast("int"), *[f"d{d}" for d in range(7)]
    )


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """The five hours of day with the highest mean per series."""
    return sr.peak_hours(repaired(spark, root)).select(
        sr.KEY, "rank", F.col("hour").cast("int"), "mean_value"
    )


def missing_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours of 2022 with no reading per series (NULL readings count as present)."""
    return sr.missing_hours(
        raw_readings(spark, root), dt.datetime(2022, 1, 1, 0), dt.datetime(2022, 12, 31, 23)
    )


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series with gaps filled by straight lines instead of carried values."""
    return sr.interpolate_hourly(raw_readings(spark, root))


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean of each repaired series, the input of ARIMA order selection."""
    return sr.daily_means(repaired(spark, root))


def persistence_errors_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """One-hour persistence errors on 2022 by hour, month, quarter and season."""
    return fc.errors_by_segment(test_year_forecasts(spark, root))


def forecast_error_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty equal-width bins of one-hour persistence errors per series, 2022."""
    return fc.error_histogram(test_year_forecasts(spark, root), 50)


def value_autocorrelation(spark: SparkSession, root: str) -> DataFrame:
    """ACF at lags 1-40 with its 95% band for each repaired series."""
    return fc.autocorrelation(repaired(spark, root), "value", 40)


def persistence_residual_tests(spark: SparkSession, root: str) -> DataFrame:
    """Ljung-Box and Jarque-Bera tests of one-hour persistence errors, 2022."""
    return fc.residual_tests(test_year_forecasts(spark, root))


def error_qq_points(spark: SparkSession, root: str) -> DataFrame:
    """Normal Q-Q points of one-hour persistence errors, 2022."""
    return fc.qq_points(test_year_forecasts(spark, root))


def sample_series_rows(spark: SparkSession, root: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """A seeded sample of 5000 repaired rows per series, for plotting."""
    return sr.sample_rows(repaired(spark, root), n, seed)


def read_wide_series_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the repaired series as one wide CSV (a column per series), then
    read chosen columns back with a declared schema into long rows."""
    fixed = repaired(spark, root)
    path = table_path(spark, "wide_series_csv")
    columns = write_wide_series_csv(fixed, path)
    return read_wide_series_csv(spark, path, "time", columns)


TRAIN_START = dt.datetime(2010, 1, 1)
TRAIN_END = dt.datetime(2021, 1, 1)
TEST_START = dt.datetime(2022, 1, 1)
TEST_END = dt.datetime(2023, 1, 1)


def training_hours(hours: DataFrame) -> DataFrame:
    """The repaired hours of 2010-2020, which alone may choose and fit a model."""
    return hours.where(F.col("value").isNotNull() & (F.col("ts") >= F.lit(TRAIN_START)) & (F.col("ts") < F.lit(TRAIN_END)))


def _ranked_orders(training: DataFrame) -> DataFrame:
    days = sr.daily_means(training)
    days = days.select(sr.KEY, F.unix_date("day").alias("t"), F.col("mean_value").alias("value"))
    return arima.select_orders(days, "t", "value")


def _every_series(spark: SparkSession, root: str, results: DataFrame) -> DataFrame:
    """``results`` with a row of NULLs for each series that has none."""
    return raw_readings(spark, root).select(sr.KEY).distinct().join(results, on=sr.KEY, how="left")


def arima_order_selection(spark: SparkSession, root: str) -> DataFrame:
    """All 105 ARIMA orders per series fitted on the daily means of 2010-2020
    and ranked by AIC; rank 1 is the order refitted on hourly data.  A series
    without such data has one row of NULLs."""
    fits = _ranked_orders(training_hours(repaired(spark, root))).checkpoint()
    return _every_series(spark, root, fits.withColumn("selected", F.col("rank") == 1))


def fitted_models(spark: SparkSession, hours: DataFrame) -> DataFrame:
    """The best order by daily means of each series with training hours, fitted
    to these hours and written as a table; NULLs where no order fits."""
    training = training_hours(hours)
    hourly = training.select(sr.KEY, sr.hour_index("ts").alias("t"), "value")
    best = _ranked_orders(training).where(F.col("rank") == 1).select(sr.KEY, "p", "d", "q").checkpoint()
    models = arima.fit_chosen(hourly, "t", "value", best)
    trained = training.groupBy(sr.KEY).agg(F.count(F.lit(1)).alias("n_train"))
    return write_table(trained.join(models, on=sr.KEY, how="left"), table_path(spark, "arima_models"))


def arima_hourly_models(spark: SparkSession, root: str) -> DataFrame:
    """The model fitted to each series' 2010-2020 hours: order, coefficients,
    error variance and likelihood; NULLs for a series without one."""
    level = F.col("const") / (1 - F.aggregate("ar", F.lit(0.0), lambda s, a: s + a))
    models = _every_series(spark, root, fitted_models(spark, repaired(spark, root)))
    return models.select(
        sr.KEY, "p", "d", "q", F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        F.when(F.col("d") == 0, level).alias("mean"), "ar", "ma", "sigma2", "loglik", "aic", "bic",
    )


def scored_year_arima(spark: SparkSession, hours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One-step-ahead forecasts on 2022 from each series' frozen hourly model,
    written as a table, and the models."""
    models = fitted_models(spark, hours)
    test = hours.where((F.col("ts") >= F.lit(TEST_START)) & (F.col("ts") < F.lit(TEST_END)))
    forecasts = arima.one_step_forecasts(test, models.where(F.col("p").isNotNull()))
    return write_table(forecasts, table_path(spark, "arima_forecasts")), models


def arima_forecasts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """`scored_year_arima` of every raw series."""
    return scored_year_arima(spark, repaired(spark, root))


def arima_hourly_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The ARIMA forecast of every hour of 2022 beside the actual value, also for
    the farms with long records; series without training hours have none."""
    readings = raw_readings(spark, root).unionByName(read_table(spark, root, "farm_history"))
    return scored_year_arima(spark, sr.repair_hourly(readings).checkpoint())[0]


def arima_one_step_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Chosen order fitted on 2010-2020 hourly data, scored one step ahead on
    2022; NULLs for a series without such a model."""
    forecasts, models = arima_forecasts(spark, root)
    scores = models.select(sr.KEY, "p", "d", "q").join(fc.score_forecasts(forecasts, [sr.KEY]), on=sr.KEY)
    return _every_series(spark, root, scores).select(sr.KEY, "p", "d", "q", *fc.METRIC_COLUMNS)


def arima_errors_by_season(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA one-step errors on 2022 by season, also written as metric rows."""
    forecasts, _ = arima_forecasts(spark, root)
    seasons = fc.errors_by_segment(forecasts).where(F.col("segmentation") == "season")
    scores = seasons.select(sr.KEY, F.col("segment").alias("season"), "n", "mae", "rmse")
    scores = write_table(scores, table_path(spark, "arima_season_errors"))
    write_metrics(scores, [sr.KEY, "season"], table_path(spark, "arima_season_metrics"))
    return scores


def arima_residual_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Ljung-Box and Jarque-Bera tests of the ARIMA test-year residuals per
    series; their ACF and Q-Q points are written as tables beside it."""
    forecasts, _ = arima_forecasts(spark, root)
    errs = forecasts.select(sr.KEY, "ts", (F.col("actual") - F.col("forecast")).alias("e"))
    write_table(fc.autocorrelation(errs, "e", 40), table_path(spark, "arima_residual_acf"))
    write_table(fc.qq_points(forecasts), table_path(spark, "arima_residual_qq"))
    return fc.residual_tests(forecasts)


def arima_vs_persistence(spark: SparkSession, root: str) -> DataFrame:
    """ARIMA one-step forecasts against 1-hour persistence on 2022, scored on
    the hours both models forecast: per series and model the MAE, the gain
    over persistence and the best and worst month."""
    hours = repaired(spark, root)
    arima_rows = scored_year_arima(spark, hours)[0].select(sr.KEY, "ts", F.lit("arima").alias("model"), "actual", "forecast")
    base = (
        fc.persistence_forecasts(hours, fc.TEST_PERIODS, (1,))
        .where(F.col("period") == "2022")
        .select(sr.KEY, "ts", F.lit("persistence").alias("model"), "actual", "forecast")
    )
    both = arima_rows.select(sr.KEY, "ts").join(base.select(sr.KEY, "ts"), on=[sr.KEY, "ts"])
    rows = arima_rows.unionByName(base).join(both, on=[sr.KEY, "ts"], how="left_semi")
    return fc.compare_models(rows, "persistence")
