"""Curing-sensor telemetry for a fleet of devices.

Frames are ``(device_id, seq, ts, kind, b0, b1, ok, flash_ok, ...)``; ``seq``
orders a device's frames.  The device firmware folds frames into state one
at a time; here every step of that fold is a prefix computation (running
counts, last good value, running maturity) done inside bounded
(device, seq-bucket) windows, so one busy device never lands in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import telemetry as tf
from tidewater.operators.ordering import nearest_known, running_sum, running_sums

DEVICE = "device_id"
# Frames per ordering bucket: bounds the rows any window task holds per device.
SEQ_BUCKET = 4096
HOUR_BUCKET = 1024
SCAN_POINTS = 1024
HOLD_TICKS = 12
BLOCK_TICKS = 6


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per (device_id, seq): of repeats and retransmissions the copy
    that arrived first counts, with all its fields."""
    fields = ["received_at", "gateway_id", "ts", "kind", "b0", "b1", "ok", "flash_ok"]
    first = frames.groupBy(DEVICE, "seq").agg(F.min(F.struct(*fields)).alias("first"))
    return first.select(DEVICE, "seq", *[F.col(f"first.{c}").alias(c) for c in [*fields[2:], *fields[1::-1]]])


def decode_frames(frames: DataFrame) -> DataFrame:
    """Distinct frames with ``temp_c``: set only for ticks that read well."""
    good = (F.col("kind") == "tick") & F.col("ok") & F.col("b0").isNotNull() & F.col("b1").isNotNull()
    return distinct_frames(frames).withColumn(
        "temp_c", F.when(good, tf.register_temperature(F.col("b0"), F.col("b1")))
    )


def counted_ticks(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the reset, hold and power-loss rules.

    Returns ``(ticks, segments)``.  ``ticks`` holds every counted tick with its
    ``session``, its 1-based index ``c`` among the session's counted ticks and
    the temperature used (``temp_used``; failed reads take the last good
    reading of the same power segment, else the seed).  ``segments`` has one
    row per (device, session, power segment) with the ticks it discarded.

    A session is the run after a reset.  A power segment is the run after a
    power loss.  A segment holds (discards its first 12 ticks) unless an
    earlier segment of its session already counted a tick, which is the case
    exactly when an earlier segment had more than 12 ticks.
    """
    f = decoded.withColumn("_b", F.floor(F.col("seq") / SEQ_BUCKET))
    counters = {
        "_session": (F.col("kind") == "reset").cast("long"),
        "_plc": (F.col("kind") == "power_loss").cast("long"),
        "_tc": (F.col("kind") == "tick").cast("long"),
    }
    # Materialised once: the segment table and the join back both read it.
    ticks = running_sums(f, [DEVICE], "seq", counters, "_b").where(F.col("kind") == "tick").checkpoint(eager=True)

    seg_keys = [DEVICE, "_session", "_plc"]
    session_w = Window.partitionBy(DEVICE, "_session").orderBy("_plc")
    before = session_w.rowsBetween(Window.unboundedPreceding, -1)
    segments = (
        ticks.groupBy(*seg_keys)
        .agg(F.min("_tc").alias("_first_tc"), F.count(F.lit(1)).alias("_nt"))
        .withColumn("_hold", ~F.coalesce(F.max(F.col("_nt") > HOLD_TICKS).over(before), F.lit(False)))
        .withColumn(
            "_counted",
            F.when(F.col("_hold"), F.greatest(F.col("_nt") - HOLD_TICKS, F.lit(0))).otherwise(F.col("_nt")),
        )
        .withColumn("_held", F.when(F.col("_hold"), F.least(F.col("_nt"), F.lit(HOLD_TICKS))).otherwise(0))
        .withColumn("_offset", F.coalesce(F.sum("_counted").over(before), F.lit(0)))
    )
    j = F.col("_tc") - F.col("_first_tc") + 1
    counted = (
        ticks.join(segments.select(*seg_keys, "_first_tc", "_hold", "_offset"), on=seg_keys)
        .withColumn("_j", j)
        .where(~F.col("_hold") | (F.col("_j") > HOLD_TICKS))
        .withColumn(
            "c", F.col("_offset") + F.when(F.col("_hold"), F.col("_j") - HOLD_TICKS).otherwise(F.col("_j"))
        )
    )
    counted = nearest_known(counted, seg_keys, "seq", "temp_c", "_b", "_last_good")
    counted = counted.withColumn("temp_used", F.coalesce(F.col("_last_good"), F.lit(tf.SEED_TEMP_C))).select(
        DEVICE, F.col("_session").cast("int").alias("session"), "_plc", "seq", "ts", "temp_c", "temp_used", "c"
    )
    segments = segments.select(DEVICE, F.col("_session").cast("int").alias("session"), "_plc", "_nt", "_held")
    return counted, segments


def maturity_curves(decoded: DataFrame, a: float = tf.DEFAULT_A, b: float = tf.DEFAULT_B) -> DataFrame:
    """Hourly curves: every 6 counted ticks close hour h of the session with
    their mean temperature; maturity accumulates ``max(avg + 10, 0)`` per hour
    and strength follows the log curve.  A trailing partial block emits
    nothing.  Columns: device_id, session, hour, avg_temp, maturity, strength."""
    ticks, _ = counted_ticks(decoded)
    return curves_from_ticks(ticks, a, b)


def curves_from_ticks(ticks: DataFrame, a: float = tf.DEFAULT_A, b: float = tf.DEFAULT_B) -> DataFrame:
    """:func:`maturity_curves` from the counted ticks of :func:`counted_ticks`."""
    blocks = (
        ticks.groupBy(DEVICE, "session", (F.floor((F.col("c") - 1) / BLOCK_TICKS) + 1).alias("hour"))
        .agg(F.avg("temp_used").alias("avg_temp"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == BLOCK_TICKS)
        .withColumn("_inc", tf.maturity_increment(F.col("avg_temp")))
        .withColumn("_hb", F.floor(F.col("hour") / HOUR_BUCKET))
    )
    curves = running_sum(blocks, [DEVICE, "session"], "hour", "_inc", "_hb", "maturity")
    return curves.select(
        DEVICE,
        "session",
        F.col("hour").cast("long"),
        "avg_temp",
        "maturity",
        tf.log_strength(F.col("maturity"), a, b).alias("strength"),
    )


def curve_report(decoded: DataFrame) -> DataFrame:
    """Per device: ticks discarded by holds and failed reads replaced."""
    ticks, segments = counted_ticks(decoded)
    return report_from_ticks(decoded, ticks, segments)


def report_from_ticks(decoded: DataFrame, ticks: DataFrame, segments: DataFrame) -> DataFrame:
    """:func:`curve_report` from the output of :func:`counted_ticks`."""
    held = segments.groupBy(DEVICE).agg(F.sum("_held").alias("held_ticks"))
    replaced = ticks.groupBy(DEVICE).agg(F.count_if(F.col("temp_c").isNull()).alias("replaced_reads"))
    devices = decoded.select(DEVICE).distinct()
    return (
        devices.join(held, on=DEVICE, how="left")
        .join(replaced, on=DEVICE, how="left")
        .select(
            DEVICE,
            F.coalesce(F.col("held_ticks"), F.lit(0)).cast("long").alias("held_ticks"),
            F.coalesce(F.col("replaced_reads"), F.lit(0)).cast("long").alias("replaced_reads"),
        )
    )


def health_observations(decoded: DataFrame) -> DataFrame:
    """Component observations: the sensor on ticks with a known read result,
    the flash wherever its write result is known."""
    sensor = decoded.where((F.col("kind") == "tick") & F.col("ok").isNotNull()).select(
        DEVICE, F.lit("sensor").alias("component"), "seq", "ts", F.col("ok").alias("healthy")
    )
    flash = decoded.where(F.col("flash_ok").isNotNull()).select(
        DEVICE, F.lit("flash").alias("component"), "seq", "ts", F.col("flash_ok").alias("healthy")
    )
    return sensor.unionByName(flash)


def health_transitions(decoded: DataFrame) -> DataFrame:
    """Disconnect and reconnect events, only where a component's health changes.
    The sensor starts alive; the flash takes its first observation silently."""
    obs = health_observations(decoded).withColumn("_b", F.floor(F.col("seq") / SEQ_BUCKET))
    prev = nearest_known(obs, [DEVICE, "component"], "seq", "healthy", "_b", "_prev", inclusive=False)
    state = F.coalesce(F.col("_prev"), F.when(F.col("component") == "sensor", F.lit(True)))
    return prev.where(state.isNotNull() & (F.col("healthy") != state)).select(
        DEVICE,
        "component",
        "seq",
        "ts",
        F.when(F.col("healthy"), "reconnected").otherwise("disconnected").alias("event"),
    )


def current_health(decoded: DataFrame) -> DataFrame:
    """Per device: sensor and flash state after the last observation (sensor
    true and flash NULL when never observed)."""
    obs = health_observations(decoded)
    last = obs.groupBy(DEVICE).agg(
        F.max(F.when(F.col("component") == "sensor", F.struct("seq", "healthy"))).getField("healthy").alias("_s"),
        F.max(F.when(F.col("component") == "flash", F.struct("seq", "healthy"))).getField("healthy").alias("flash_ok"),
    )
    return last.select(DEVICE, F.coalesce(F.col("_s"), F.lit(True)).alias("sensor_ok"), "flash_ok")


def decode_log_dumps(dumps: DataFrame) -> DataFrame:
    """Binary flash dumps to hourly records.

    Slot h occupies bytes 16(h-1) .. 16h-1; partial final slots are ignored.
    A slot is kept when h <= uptime_hours and its leading little-endian
    uint32 equals h (erased or skipped slots fail that test).  The three
    float32 fields mean maturity and strength (``maturity_v1``) or mean
    temperature, increment and maturity (``temperature_v2``).  Copies of a
    dump collapse after decoding, so the binary column is never shuffled.
    """
    n_slots = F.least(F.floor(F.length("content") / 16), F.col("uptime_hours"))
    slots = dumps.where(F.col("content").isNotNull()).select(
        "dump_id",
        DEVICE,
        "layout",
        "content",
        F.explode(
            F.when(n_slots >= 1, F.sequence(F.lit(1).cast("long"), n_slots.cast("long"))).otherwise(
                F.array().cast("array<long>")
            )
        ).alias("hour"),
    )
    off = (F.col("hour") - 1) * 16
    fields = slots.where(tf.le_uint(F.col("content"), off) == F.col("hour")).select(
        "dump_id",
        "hour",
        DEVICE,
        "layout",
        tf.float32_from_bits(tf.le_uint(F.col("content"), off + 4)).alias("_f1"),
        tf.float32_from_bits(tf.le_uint(F.col("content"), off + 8)).alias("_f2"),
        tf.float32_from_bits(tf.le_uint(F.col("content"), off + 12)).alias("_f3"),
    )
    v1 = F.col("layout") == "maturity_v1"
    v2 = F.col("layout") == "temperature_v2"
    return fields.select(
        "dump_id",
        "hour",
        DEVICE,
        "layout",
        F.when(v2, F.col("_f1")).alias("mean_temp"),
        F.when(v2, F.col("_f2")).alias("increment"),
        F.when(v1, F.col("_f1")).when(v2, F.col("_f3")).alias("maturity"),
        F.when(v1, F.col("_f2")).alias("strength"),
    ).distinct()


def calibration_points(lab: DataFrame, curves: DataFrame) -> DataFrame:
    """Lab cylinder strengths (one per test) beside the companion device's
    session-0 maturity at the test age; unmatched or non-positive maturities
    are dropped.  Columns: mix_id, device_id, maturity, strength."""
    tests = lab.groupBy("test_id").agg(
        F.any_value("mix_id").alias("mix_id"),
        F.any_value(DEVICE).alias(DEVICE),
        F.any_value("age_hours").alias("age_hours"),
        F.any_value("strength_mpa").alias("strength"),
    )
    at_age = curves.where(F.col("session") == 0).select(DEVICE, F.col("hour").alias("age_hours"), "maturity")
    return (
        tests.where(F.col("strength").isNotNull())
        .join(at_age, on=[DEVICE, "age_hours"], how="inner")
        .where(F.col("maturity") > 0)
        .select("mix_id", DEVICE, "maturity", "strength")
    )


def calibrate_log(points: DataFrame) -> DataFrame:
    """Least squares ``strength = a + b ln(maturity)`` per mix; a, b and r2
    (squared correlation) are NULL with fewer than two distinct maturities."""
    x, y = F.log("maturity"), F.col("strength")
    fit = points.groupBy("mix_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_distinct("maturity").alias("_nx"),
        F.regr_intercept(y, x).alias("a"),
        F.regr_slope(y, x).alias("b"),
        F.regr_r2(y, x).alias("r2"),
    )
    ok = F.col("_nx") >= 2
    return fit.select(
        "mix_id", "n_points", *[F.when(ok, F.col(c)).alias(c) for c in ("a", "b", "r2")]
    )


def _saturating_scan(maturity: np.ndarray, strength: np.ndarray, ks: np.ndarray) -> tuple[float, float, float]:
    """sse(k), k and A(k) of ``f = A (1 - exp(-k M))`` for the best of the candidates ``ks``."""
    fg, gg = np.zeros(len(ks)), np.zeros(len(ks))
    for begin in range(0, len(maturity), SCAN_POINTS):
        part = slice(begin, begin + SCAN_POINTS)
        g = 1.0 - np.exp(-np.outer(ks, maturity[part]))
        fg += g @ strength[part]
        gg += (g * g).sum(axis=1)
    ks, fg, gg = ks[gg > 0], fg[gg > 0], gg[gg > 0]
    if not len(ks):
        return np.inf, float("nan"), float("nan")
    a = fg / gg
    sse = strength @ strength - a * fg
    best = int(np.argmin(sse))
    return float(sse[best]), float(ks[best]), float(a[best])


def calibrate_saturating(points: DataFrame, k_min: float = 1e-6, k_max: float = 1.0, steps: int = 400,
                         rounds: int = 3) -> DataFrame:
    """Least squares ``f = A (1 - exp(-k M))`` per mix with at least two
    distinct maturities.  For fixed k the best A is ``sum(f g) / sum(g^2)``, so
    only k is searched: a log-spaced scan of [k_min, k_max], then ``rounds``
    finer linear scans between the neighbours of the best k so far.  The
    candidates are tried where the mix's points are, so no row is made for them."""
    ratio = (k_max / k_min) ** (1 / steps)

    def fit(mix: pd.DataFrame) -> pd.DataFrame:
        m, f = mix["maturity"].to_numpy(float), mix["strength"].to_numpy(float)
        if len(np.unique(m)) < 2:
            return pd.DataFrame({"mix_id": [mix["mix_id"].iloc[0]], "n_points": len(m), "A": np.nan, "k": np.nan, "sse": np.nan})
        best = _saturating_scan(m, f, np.clip(np.geomspace(k_min, k_max, steps + 1), k_min, k_max))
        low, high = max(best[1] / ratio, k_min), min(best[1] * ratio, k_max)
        for _ in range(rounds):
            best = min(best, _saturating_scan(m, f, np.linspace(low, high, steps + 1)))
            width = (high - low) / steps
            low, high = max(best[1] - width, k_min), min(best[1] + width, k_max)
        return pd.DataFrame({"mix_id": [mix["mix_id"].iloc[0]], "n_points": len(m), "A": best[2], "k": best[1], "sse": best[0]})

    return points.select("mix_id", "maturity", "strength").groupBy("mix_id").applyInPandas(
        fit, "mix_id string, n_points long, A double, k double, sse double").where(F.col("A").isNotNull())


def compare_strength_models(points: DataFrame) -> DataFrame:
    """Root mean square error of each mix's measured strengths under the default
    constants and its own two fits; NULL for a fit the mix has too few points for."""
    log_fit = calibrate_log(points).select("mix_id", "a", "b")
    saturating_fit = calibrate_saturating(points).select("mix_id", "A", "k").withColumnRenamed("A", "limit")
    m = F.col("maturity")
    estimates = F.create_map(
        F.lit("default"), tf.log_strength(m),
        F.lit("log"), F.col("a") + F.col("b") * F.log(m),
        F.lit("saturating"), F.col("limit") * (1 - F.exp(-F.col("k") * m)),
    )
    rows = points.join(log_fit, on="mix_id").join(saturating_fit, on="mix_id", how="left")
    errors = rows.select("mix_id", "strength", F.explode(estimates).alias("model", "estimate"))
    return errors.groupBy("mix_id", "model").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sqrt(F.avg(F.pow(F.col("strength") - F.col("estimate"), 2))).alias("rmse"),
    )


def curve_points(points: DataFrame, fit: DataFrame, n: int = 200, stretch: float = 2.5) -> DataFrame:
    """``n`` evenly spaced maturities from the smallest observed to ``stretch``
    times the largest, with the unclamped fitted log strength."""
    span = points.groupBy("mix_id").agg(F.min("maturity").alias("_lo"), F.max("maturity").alias("_hi"))
    good = fit.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    base = good.join(span, on="mix_id").select(
        "mix_id", "a", "b", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i")
    )
    m = F.col("_lo") + (F.lit(stretch) * F.col("_hi") - F.col("_lo")) * F.col("i") / (n - 1)
    return base.select(
        "mix_id",
        F.col("i").cast("int"),
        m.alias("maturity"),
        tf.log_strength(m, F.col("a"), F.col("b"), clamp=False).alias("strength"),
    )


def device_mix(lab: DataFrame) -> DataFrame:
    """Each companion device's concrete mix (devices serve one mix)."""
    return lab.groupBy(DEVICE).agg(F.min("mix_id").alias("mix_id"))


def recalibrate(curves: DataFrame, lab: DataFrame, fit: DataFrame) -> DataFrame:
    """Strength of every curve row from its mix's own log fit, or the default
    constants when the mix has none."""
    consts = fit.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select("mix_id", "a", "b")
    rows = curves.join(device_mix(lab), on=DEVICE, how="left").join(consts, on="mix_id", how="left")
    calibrated = F.col("a").isNotNull()
    a = F.coalesce(F.col("a"), F.lit(tf.DEFAULT_A))
    b = F.coalesce(F.col("b"), F.lit(tf.DEFAULT_B))
    return rows.select(
        DEVICE,
        "session",
        "hour",
        "mix_id",
        "maturity",
        tf.log_strength(F.col("maturity"), a, b).alias("strength"),
        calibrated.alias("calibrated"),
    )


# A strength broadcast: four digits, a point, four digits, optional spaces, 'MPa'.
BEACON_PATTERN = r"^([0-9]{4}\.[0-9]{4}) *MPa$"


def latest_beacon(scans: DataFrame) -> DataFrame:
    """Latest valid strength broadcast per device (by ts, then event_id) and
    the number of scans heard from it; devices with no valid payload are
    left out.  Input columns: device_id, ts, event_id, payload."""
    valid = F.coalesce(F.col("payload").rlike(BEACON_PATTERN), F.lit(False))
    value = F.regexp_extract("payload", BEACON_PATTERN, 1).cast("double")
    best = F.max(F.when(valid, F.struct("ts", "event_id", value.alias("strength"))))
    return (
        scans.groupBy(DEVICE)
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_scans"))
        .where(F.col("_b").isNotNull())
        .select(DEVICE, F.col("_b.strength").alias("strength"), F.col("_b.ts").alias("ts"), "n_scans")
    )
