"""Streaming telemetry: the maturity fold as keyed state, and event-time hourly
temperatures with a lateness allowance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewater.functions import telemetry as tf
from tidewater.operators.telemetry import BLOCK_TICKS, HOLD_TICKS
from tidewater.streaming.common import KeyedTable, append_batch, read_appended, stream_home

FRAME_FIELDS = "seq long, kind string, temp_c double"

STATE_SCHEMA = T.StructType(
    [
        T.StructField("next_seq", T.LongType()),
        T.StructField("session", T.IntegerType()),
        T.StructField("hold", T.IntegerType()),
        T.StructField("counted", T.BooleanType()),
        T.StructField("block", T.ArrayType(T.DoubleType())),
        T.StructField("hour", T.LongType()),
        T.StructField("maturity", T.DoubleType()),
        T.StructField("last_good", T.DoubleType()),
        T.StructField(
            "pending",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("seq", T.LongType()),
                        T.StructField("kind", T.StringType()),
                        T.StructField("temp_c", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("record", T.StringType()),
        T.StructField("session", T.IntegerType()),
        T.StructField("hour", T.LongType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("maturity", T.DoubleType()),
        T.StructField("strength", T.DoubleType()),
        T.StructField("ignored", T.LongType()),
    ]
)

CURVE_SCHEMA = T.StructType([f for f in OUTPUT_SCHEMA.fields if f.name not in ("record", "ignored")])


class DeviceFold:
    """The device rules applied frame by frame, resumable from saved state."""

    def __init__(self, saved: tuple | None):
        if saved is None:
            self.next_seq, self.session, self.hold, self.counted = 1, 0, HOLD_TICKS, False
            self.block, self.hour, self.maturity, self.last_good, self.pending = [], 0, 0.0, None, {}
        else:
            (self.next_seq, self.session, self.hold, self.counted, block, self.hour, self.maturity,
             self.last_good, pending) = saved
            self.block = list(block or [])
            self.pending = {int(p[0]): (p[1], p[2]) for p in (pending or [])}

    def saved(self) -> tuple:
        pending = [(s, k, t) for s, (k, t) in sorted(self.pending.items())]
        return (self.next_seq, self.session, self.hold, self.counted, self.block, self.hour, self.maturity,
                self.last_good, pending)

    def apply(self, kind: str, temp: float | None) -> tuple | None:
        if kind == "reset":
            self.session += 1
            self.hold, self.counted, self.block, self.hour, self.maturity, self.last_good = (
                HOLD_TICKS, False, [], 0, 0.0, None)
            return None
        if kind == "power_loss":
            self.last_good = None
            if not self.counted:
                self.hold = HOLD_TICKS
            return None
        if kind != "tick":
            return None
        if self.hold > 0:
            self.hold -= 1
            return None
        self.counted = True
        if temp is None:
            temp = self.last_good if self.last_good is not None else tf.SEED_TEMP_C
        else:
            self.last_good = temp
        self.block.append(temp)
        if len(self.block) < BLOCK_TICKS:
            return None
        avg = sum(self.block) / BLOCK_TICKS
        self.block = []
        self.hour += 1
        self.maturity += max(avg - tf.DATUM_C, 0.0)
        m = self.maturity
        strength = 0.0 if m <= 0 else max(0.0, tf.DEFAULT_A + tf.DEFAULT_B * math.log(m))
        return (self.session, self.hour, avg, m, strength)

    def offer(self, seq: int, kind: str, temp: float | None) -> tuple[list[tuple], int]:
        """Queue a frame and apply every frame that is now next in line.
        Returns the closed hours and the number of ignored repeats."""
        if seq < self.next_seq or seq in self.pending:
            return [], 1
        self.pending[seq] = (kind, temp)
        out = []
        while self.next_seq in self.pending:
            k, t = self.pending.pop(self.next_seq)
            self.next_seq += 1
            row = self.apply(k, t)
            if row is not None:
                out.append(row)
        return out, 0


def _fold_device(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    fold = DeviceFold(state.get if state.exists else None)
    frames = pd.concat(list(batches), ignore_index=True).sort_values("seq")
    hours, ignored = [], 0
    for seq, kind, temp in zip(frames["seq"], frames["kind"], frames["temp_c"]):
        t = None if temp is None or (isinstance(temp, float) and math.isnan(temp)) else float(temp)
        rows, skip = fold.offer(int(seq), kind, t)
        hours.extend(rows)
        ignored += skip
    state.update(fold.saved())
    device = key[0]
    out = pd.DataFrame(
        {
            "device_id": [device] * len(hours),
            "record": ["hour"] * len(hours),
            "session": [h[0] for h in hours],
            "hour": [h[1] for h in hours],
            "avg_temp": [h[2] for h in hours],
            "maturity": [h[3] for h in hours],
            "strength": [h[4] for h in hours],
            "ignored": [0] * len(hours),
        }
    )
    if ignored:
        out = pd.concat(
            [out, pd.DataFrame({"device_id": [device], "record": ["ignored"], "session": [None], "hour": [None],
                                "avg_temp": [None], "maturity": [None], "strength": [None], "ignored": [ignored]})],
            ignore_index=True,
        )
    yield out


def decoded_stream(frames: DataFrame) -> DataFrame:
    good = (F.col("kind") == "tick") & F.col("ok") & F.col("b0").isNotNull() & F.col("b1").isNotNull()
    return frames.withColumn("temp_c", F.when(good, tf.register_temperature(F.col("b0"), F.col("b1"))))


def run_maturity_stream(spark: SparkSession, frames: DataFrame, home: str) -> DataFrame:
    """Fold a frame stream into hourly curves per device, in seq order.

    Frames arriving ahead of a missing seq wait in the device's state; frames
    at or below the applied seq are ignored and counted.  Hours go to an
    append table (a folder per micro-batch), ignored counts to a report.
    Runs until the available input is consumed; a rerun resumes from the
    checkpoint.
    """
    folded = (
        decoded_stream(frames)
        .select("device_id", "seq", "kind", "temp_c")
        .groupBy("device_id")
        .applyInPandasWithState(_fold_device, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )
    curves_dir = f"{home}/curves"
    report_dir = f"{home}/ignored"

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch.where(F.col("record") == "hour").select(*[f.name for f in CURVE_SCHEMA.fields]), batch_id,
                     curves_dir)
        append_batch(batch.where(F.col("record") == "ignored").select("device_id", "ignored"), batch_id, report_dir)
        batch.unpersist()

    q = (
        folded.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_appended(spark, curves_dir, CURVE_SCHEMA)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean_temp", T.DoubleType()),
        T.StructField("increment", T.DoubleType()),
    ]
)


ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("late", T.BooleanType()),
    ]
)


def run_hourly_stream(spark: SparkSession, frames: DataFrame, home: str, allowance_hours: int = 2) -> DataFrame:
    """Hourly mean temperature and maturity increment per device by event time.

    A frame counts only when it arrived (``received_at``) no later than
    ``allowance_hours`` after its clock hour ends; the test is per copy, so
    filtering before de-duplication keeps exactly the frames whose first
    arrival was on time.  The hour start is the watermarked event time, with
    a delay covering the allowance, so window and de-duplication state is
    dropped once no on-time frame can reach it.  Windows are upserted into a
    keyed table each micro-batch.  A second pass notes per frame whether a
    copy was on time; `dropped_frames` counts those without one, and each run
    appends that count to a report.
    """
    hour = F.date_trunc("hour", "ts")
    limit = hour + F.expr(f"INTERVAL {1 + allowance_hours} HOURS")
    decoded = decoded_stream(frames).where(F.col("temp_c").isNotNull()).withColumn("window_start", hour)
    late = F.col("received_at") > limit
    on_time = (
        decoded.where(~late)
        .withWatermark("window_start", f"{allowance_hours + 2} hours")
        .dropDuplicatesWithinWatermark(["device_id", "seq"])
    )
    windows = on_time.groupBy("device_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("temp_c").alias("mean_temp")
    ).withColumn("increment", tf.maturity_increment(F.col("mean_temp")))
    table = KeyedTable(spark, f"{home}/windows", ["device_id", "window_start"])

    q = (
        windows.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: table.upsert(b, i))
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    copies = decoded.select("device_id", "seq", late.alias("late"))
    q = (
        copies.writeStream.foreachBatch(
            lambda b, i: append_batch(b.groupBy("device_id", "seq").agg(F.min("late").alias("late")), i, f"{home}/arrivals")
        )
        .option("checkpointLocation", f"{home}/arrivals_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    dropped_frames(spark, home).write.mode("append").parquet(f"{home}/late_report")
    cur = table.current()
    return cur if cur is not None else spark.createDataFrame([], HOURLY_SCHEMA)


def dropped_frames(spark: SparkSession, home: str) -> DataFrame:
    """One row: ``late_frames``, the frames of which every copy so far came too late."""
    arrivals = read_appended(spark, f"{home}/arrivals", ARRIVALS_SCHEMA)
    frames = arrivals.groupBy("device_id", "seq").agg(F.min("late").alias("late"))
    return frames.agg(F.count_if("late").alias("late_frames"))


def maturity_home(spark: SparkSession, tag: str) -> str:
    return stream_home(spark, "maturity", tag)


HEALTH_STATE = T.StructType(
    [
        T.StructField("sensor_ok", T.BooleanType()),
        T.StructField("flash_ok", T.BooleanType()),
        T.StructField("next_seq", T.LongType()),
        T.StructField(
            "waiting",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("seq", T.LongType()),
                        T.StructField("ts", T.TimestampType()),
                        T.StructField("kind", T.StringType()),
                        T.StructField("ok", T.BooleanType()),
                        T.StructField("flash_ok", T.BooleanType()),
                    ]
                )
            ),
        ),
    ]
)
HEALTH_EVENTS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("component", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("event", T.StringType()),
    ]
)


def _health_device(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one device's frames strictly in seq order.  A frame that arrives
    early waits for the missing ones; repeats of a frame are skipped."""
    sensor, flash, next_seq, waiting = state.get if state.exists else (True, None, 1, [])
    held = {int(w[0]): tuple(w[1:]) for w in waiting or []}
    frames = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "seq"])
    for seq, ts, kind, *health in frames[["seq", "ts", "kind", "ok", "flash_ok"]].itertuples(index=False):
        if seq >= next_seq:
            held.setdefault(int(seq), (ts, kind, *(None if pd.isna(h) else bool(h) for h in health)))
    events = []
    while next_seq in held:
        ts, kind, ok, flash_ok = held.pop(next_seq)
        if kind == "tick" and ok is not None and ok != sensor:
            sensor = ok
            events.append(("sensor", next_seq, ts, "reconnected" if ok else "disconnected"))
        if flash_ok is not None:
            if flash is not None and flash_ok != flash:
                events.append(("flash", next_seq, ts, "reconnected" if flash_ok else "disconnected"))
            flash = flash_ok
        next_seq += 1
    state.update((sensor, flash, next_seq, [(seq, *frame) for seq, frame in sorted(held.items())]))
    yield pd.DataFrame(
        {
            "device_id": [key[0]] * len(events),
            "component": [e[0] for e in events],
            "seq": [e[1] for e in events],
            "ts": [e[2] for e in events],
            "event": [e[3] for e in events],
        }
    )


def run_health_stream(spark: SparkSession, frames: DataFrame, home: str) -> DataFrame:
    """Sensor and flash disconnect/reconnect alerts from the frame stream.

    Per device the state holds the current health of both components, the
    next seq to apply and the frames that wait for it, so alerts are those of
    the frames in order, whatever order they arrive in, across restarts.  Alerts go to a folder per micro-batch."""
    alerts = (
        frames.select("device_id", "seq", "ts", "kind", "ok", "flash_ok", "received_at")
        .groupBy("device_id")
        .applyInPandasWithState(_health_device, HEALTH_EVENTS, HEALTH_STATE, "append", GroupStateTimeout.NoTimeout)
    )
    out_dir = f"{home}/alerts"
    q = (
        alerts.writeStream.foreachBatch(lambda b, i: append_batch(b, i, out_dir))
        .option("checkpointLocation", f"{home}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_appended(spark, out_dir, HEALTH_EVENTS)
