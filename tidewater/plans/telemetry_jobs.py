"""Curing-sensor jobs: each takes (spark, folder of raw tables) and returns
its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import telemetry as tm
from tidewater.session import table_path, tasks_sized_for
from tidewater.sources.sinks import write_table
from tidewater.sources.tables import read_table


def decoded_frames(spark: SparkSession, root: str) -> DataFrame:
    return tm.decode_frames(read_table(spark, root, "sensor_frames"))


def curves(spark: SparkSession, root: str) -> DataFrame:
    """Maturity curves, materialised once for jobs that build on them."""
    with tasks_sized_for(spark, read_table(spark, root, "sensor_frames").count()):
        return tm.maturity_curves(decoded_frames(spark, root)).checkpoint(eager=True)


def decode_sensor_frames(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct frame with its temperature in degrees Celsius."""
    return decoded_frames(spark, root).select("device_id", "seq", "ts", "kind", "temp_c", "received_at")


def fleet_maturity_curves(spark: SparkSession, root: str) -> DataFrame:
    """Hourly temperature, maturity and strength per device session.

    Writes the curves table and a per-device report of ticks discarded by
    holds and failed reads replaced.  The curves are range-partitioned and
    sorted by (device, session, hour): a busy device spreads over several
    writers, and each file covers a narrow device range, so Parquet min/max
    statistics skip files for a device filter without one folder per device
    (a fleet of millions of devices would otherwise mean millions of folders).
    """
    with tasks_sized_for(spark, read_table(spark, root, "sensor_frames").count()):
        decoded = decoded_frames(spark, root).checkpoint(eager=True)
        ticks, segments = tm.counted_ticks(decoded)
        out = (
            tm.curves_from_ticks(ticks)
            .repartitionByRange("device_id", "session", "hour")
            .sortWithinPartitions("device_id", "session", "hour")
        )
        written = write_table(out, table_path(spark, "maturity_curves"))
        write_table(tm.report_from_ticks(decoded, ticks, segments), table_path(spark, "maturity_curve_report"))
    return written.select("device_id", "session", "hour", "avg_temp", "maturity", "strength")


def device_health_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Sensor and flash disconnect/reconnect events per device."""
    return tm.health_transitions(decoded_frames(spark, root))


def decode_log_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Hourly records parsed out of binary flash dumps."""
    return tm.decode_log_dumps(read_table(spark, root, "log_dumps"))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return tm.calibration_points(read_table(spark, root, "lab_strengths"), curves(spark, root))


def calibrate_log_strength(spark: SparkSession, root: str) -> DataFrame:
    """Per-mix fit of strength = a + b ln(maturity) from lab cylinders."""
    return tm.calibrate_log(_points(spark, root))


def calibrate_saturating_strength(spark: SparkSession, root: str) -> DataFrame:
    """Per-mix least-squares fit of strength = A (1 - exp(-k maturity))."""
    return tm.calibrate_saturating(_points(spark, root).checkpoint(eager=True))


def strength_model_check(spark: SparkSession, root: str) -> DataFrame:
    """How far each strength model lies from the cylinders measured in the lab, per mix."""
    return tm.compare_strength_models(_points(spark, root).checkpoint(eager=True))


def strength_curve_points(spark: SparkSession, root: str) -> DataFrame:
    """Two hundred points of each mix's fitted log strength curve."""
    pts = _points(spark, root).checkpoint(eager=True)
    return tm.curve_points(pts, tm.calibrate_log(pts))


def recalibrated_strength(spark: SparkSession, root: str) -> DataFrame:
    """Curve strengths recomputed with each mix's own calibration."""
    lab = read_table(spark, root, "lab_strengths")
    c = curves(spark, root)
    fit = tm.calibrate_log(tm.calibration_points(lab, c))
    return tm.recalibrate(c, lab, fit)


def fleet_status_board(spark: SparkSession, root: str) -> DataFrame:
    """Per device: last frame, latest curve row, mix and component health."""
    frames = read_table(spark, root, "sensor_frames")
    decoded = tm.decode_frames(frames)
    last_frame = frames.groupBy("device_id").agg(
        F.max(F.struct(F.col("seq"), (-F.unix_micros("received_at")).alias("_r"), "gateway_id", "ts")).alias("_f")
    ).select("device_id", F.col("_f.gateway_id").alias("gateway_id"), F.col("_f.ts").alias("last_ts"))
    c = curves(spark, root)
    latest = c.groupBy("device_id").agg(
        F.max(F.struct("session", "hour", "maturity", "strength")).alias("_c")
    ).select(
        "device_id",
        F.col("_c.session").alias("session"),
        F.col("_c.hour").alias("hour"),
        F.col("_c.maturity").alias("maturity"),
        F.col("_c.strength").alias("strength"),
    )
    lab = read_table(spark, root, "lab_strengths")
    return (
        last_frame.join(latest, on="device_id", how="left")
        .join(tm.device_mix(lab), on="device_id", how="left")
        .join(tm.current_health(decoded), on="device_id", how="left")
        .select(
            "device_id", "gateway_id", "last_ts", "session", "hour", "maturity", "strength", "mix_id",
            F.coalesce(F.col("sensor_ok"), F.lit(True)).alias("sensor_ok"), "flash_ok",
        )
    )
