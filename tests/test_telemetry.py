"""Telemetry jobs against a plain sequential fold of the device rules, and
small hand-built frames for decoding, holds, dumps and calibration."""

from __future__ import annotations

import datetime as dt
import math
import struct

import pytest
from pyspark.sql import functions as F

from support import duck_query
from tidewater.functions import telemetry as tf
from tidewater.operators import telemetry as tm
from tidewater.plans import telemetry_jobs as tj
from tidewater.session import tasks_sized_for

FRAME_SCHEMA = (
    "device_id string, seq long, ts timestamp, kind string, b0 int, b1 int, ok boolean, flash_ok boolean, "
    "gateway_id string, received_at timestamp"
)


def fold_device(frames):
    """The device rules applied one frame at a time (the brute-force form)."""
    out = []
    session, hold, counted_any, block, hour, maturity, last_good = 0, 12, False, [], 0, 0.0, None
    for f in frames:
        if f["kind"] == "reset":
            session, hold, counted_any, block, hour, maturity, last_good = session + 1, 12, False, [], 0, 0.0, None
            continue
        if f["kind"] == "power_loss":
            last_good = None
            if not counted_any:
                hold = 12
            continue
        if hold > 0:
            hold -= 1
            continue
        counted_any = True
        t = f["temp_c"]
        if t is None:
            t = last_good if last_good is not None else 25.0
        else:
            last_good = t
        block.append(t)
        if len(block) == 6:
            avg = sum(block) / 6
            block = []
            hour += 1
            maturity += max(avg + 10, 0)
            strength = 0.0 if maturity <= 0 else max(0.0, -35.4926 + 7.5004 * math.log(maturity))
            out.append((session, hour, avg, maturity, strength))
    return out


def _frames(spark, kinds_temps, device="d1"):
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for i, (kind, temp) in enumerate(kinds_temps):
        b0 = b1 = ok = None
        if kind == "tick":
            ok = temp is not None
            if ok:
                raw = int(round(temp / 0.0625)) & 0xFFF
                b0, b1 = raw >> 4, (raw & 0xF) << 4
        ts = t0 + dt.timedelta(minutes=10 * i)
        rows.append((device, i + 1, ts, kind, b0, b1, ok, None, "g", ts))
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_register_examples(spark):
    df = spark.createDataFrame([(0x19, 0x00), (0xFF, 0xF0), (0xE7, 0x00), (0x7F, 0xF0)], "b0 int, b1 int")
    got = [r[0] for r in df.select(tf.register_temperature(F.col("b0"), F.col("b1"))).collect()]
    assert got == [25.0, -0.0625, -25.0, 127.9375]


def test_hold_and_block_boundaries(spark):
    c17 = tm.maturity_curves(tm.decode_frames(_frames(spark, [("tick", 25.0)] * 17))).collect()
    c18 = tm.maturity_curves(tm.decode_frames(_frames(spark, [("tick", 25.0)] * 18))).collect()
    assert c17 == []
    assert len(c18) == 1 and c18[0].maturity == pytest.approx(35.0)


def test_held_ticks_do_not_seed_last_good(spark):
    frames = [("tick", 40.0)] * 12 + [("tick", None)] + [("tick", 25.0)] * 5
    rows = tm.maturity_curves(tm.decode_frames(_frames(spark, frames))).collect()
    assert rows[0].avg_temp == pytest.approx(25.0)


def test_power_loss_and_reset(spark):
    # power loss after 3 counted ticks: the block completes after 3 more
    pl = [("tick", 20.0)] * 15 + [("power_loss", None)] + [("tick", 20.0)] * 3
    assert len(tm.maturity_curves(tm.decode_frames(_frames(spark, pl))).collect()) == 1
    # a reset there instead starts over: 12 held plus 6 counted ticks needed
    rs = [("tick", 20.0)] * 15 + [("reset", None)] + [("tick", 20.0)] * 17
    assert tm.maturity_curves(tm.decode_frames(_frames(spark, rs))).where("session = 1").count() == 0
    rs18 = [("tick", 20.0)] * 15 + [("reset", None)] + [("tick", 20.0)] * 18
    assert tm.maturity_curves(tm.decode_frames(_frames(spark, rs18))).where("session = 1").count() == 1


def test_frost_block_keeps_maturity(spark):
    frames = [("tick", 25.0)] * 18 + [("tick", -12.0)] * 6
    rows = tm.maturity_curves(tm.decode_frames(_frames(spark, frames))).orderBy("hour").collect()
    assert [r.hour for r in rows] == [1, 2]
    assert rows[1].maturity == rows[0].maturity


def test_curves_equal_sequential_fold(spark, sf001):
    decoded = tj.decoded_frames(spark, sf001).toPandas().sort_values(["device_id", "seq"])
    expected = {}
    for device, grp in decoded.groupby("device_id"):
        frames = [
            {"kind": k, "temp_c": (None if (t is None or (isinstance(t, float) and math.isnan(t))) else t)}
            for k, t in zip(grp["kind"], grp["temp_c"])
        ]
        for session, hour, avg, m, s in fold_device(frames):
            expected[(device, session, hour)] = (avg, m, s)
    got = {(r.device_id, r.session, r.hour): (r.avg_temp, r.maturity, r.strength)
           for r in tj.fleet_maturity_curves(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (avg, m, s) in expected.items():
        g = got[k]
        assert g[0] == pytest.approx(avg, abs=1e-9) and g[1] == pytest.approx(m, rel=1e-9)
        assert g[2] == pytest.approx(s, rel=1e-9, abs=1e-9)
    for device_rows in tj.fleet_maturity_curves(spark, sf001).groupBy("device_id", "session").agg(
        F.sort_array(F.collect_list(F.struct("hour", "maturity"))).alias("c")
    ).collect():
        ms = [x.maturity for x in device_rows.c]
        assert ms == sorted(ms)


def test_health_transitions_equal_sequential_scan(spark, sf001):
    decoded = tj.decoded_frames(spark, sf001).toPandas().sort_values(["device_id", "seq"])
    expected = set()
    for device, grp in decoded.groupby("device_id"):
        sensor, flash = True, None
        for row in grp.itertuples():
            if row.kind == "tick" and row.ok is not None and not (isinstance(row.ok, float) and math.isnan(row.ok)):
                if bool(row.ok) != sensor:
                    expected.add((device, "sensor", row.seq, "reconnected" if row.ok else "disconnected"))
                sensor = bool(row.ok)
            fo = row.flash_ok
            if fo is not None and not (isinstance(fo, float) and math.isnan(fo)):
                if flash is not None and bool(fo) != flash:
                    expected.add((device, "flash", row.seq, "reconnected" if fo else "disconnected"))
                flash = bool(fo)
    got = {(r.device_id, r.component, r.seq, r.event) for r in tj.device_health_transitions(spark, sf001).collect()}
    assert got == expected


def test_log_dump_slot(spark):
    content = bytearray(b"\xff" * 368) + bytes.fromhex("18000000" "00005244" "00007041" "00000000")
    dumps = spark.createDataFrame(
        [(1, "d", 30, "maturity_v1", bytes(content)), (1, "d", 30, "maturity_v1", bytes(content)),
         (2, "d", 10, "maturity_v1", bytes(content)), (3, "d", 30, "maturity_v1", None)],
        "dump_id long, device_id string, uptime_hours long, layout string, content binary",
    )
    rows = tm.decode_log_dumps(dumps).collect()
    assert [(r.dump_id, r.hour, r.maturity, r.strength) for r in rows] == [(1, 24, 840.0, 15.0)]


def test_log_dumps_match_python_parser(spark, sf001):
    raw = duck_query(sf001, "SELECT * FROM log_dumps")
    expected = set()
    for r in raw.itertuples():
        if r.content is None:
            continue
        data = bytes(r.content)
        for h in range(1, len(data) // 16 + 1):
            if h > r.uptime_hours:
                break
            hh, f1, f2, f3 = struct.unpack_from("<Ifff", data, 16 * (h - 1))
            if hh != h:
                continue
            if r.layout == "maturity_v1":
                expected.add((r.dump_id, h, None, None, f1, f2))
            else:
                expected.add((r.dump_id, h, f1, f2, f3, None))
    got = {(r.dump_id, r.hour, r.mean_temp, r.increment, r.maturity, r.strength)
           for r in tj.decode_log_dumps(spark, sf001).collect()}
    assert got == expected


def _points(spark, pts):
    return spark.createDataFrame([("m", "d", math.exp(x), y) for x, y in pts],
                                 "mix_id string, device_id string, maturity double, strength double")


def test_log_calibration_example(spark):
    pts = _points(spark, [(6.8834, 14.9), (7.9884, 27.3), (8.8201, 29.02)])
    r = tm.calibrate_log(pts).collect()[0]
    assert r.a == pytest.approx(-35.4926, abs=1e-3) and r.b == pytest.approx(7.5004, abs=1e-3)


def test_saturating_calibration_near_brute_minimum(spark):
    raw = [(6.8834, 14.9), (7.9884, 27.3), (8.8201, 29.02)]
    r = tm.calibrate_saturating(_points(spark, raw)).collect()[0]

    def sse(k):
        g = [1 - math.exp(-k * math.exp(x)) for x, _ in raw]
        a = sum(y * gi for (_, y), gi in zip(raw, g)) / sum(gi * gi for gi in g)
        return sum((y - a * gi) ** 2 for (_, y), gi in zip(raw, g))

    brute = min(sse(10 ** (-6 + 6 * i / 200000)) for i in range(200001))
    assert r.sse <= brute * 1.001
    assert r.sse == pytest.approx(sse(r.k), rel=1e-9)
    assert r.A == pytest.approx(29.682, abs=0.01) and r.k == pytest.approx(0.00075248, rel=1e-3)


def test_strength_examples(spark):
    df = spark.createDataFrame([(0.0,), (105.0,), (140.0,), (840.0,), (5880.0,)], "m double")
    got = [r[0] for r in df.select(tf.log_strength(F.col("m"))).collect()]
    for g, want in zip(got, [0, 0, 1.571695, 15.010608, 29.605712]):
        assert g == pytest.approx(want, abs=1e-5)


def test_shuffles_of_more_rows_are_dealt_over_more_tasks(spark):
    rows = spark.range(100).groupBy((F.col("id") % 7).alias("k")).count()

    def planned(frame):
        return frame.select("*")._jdf.queryExecution().executedPlan().toString()

    with tasks_sized_for(spark, 40, most=2):
        assert ", 20)" in planned(rows)
    with tasks_sized_for(spark, 10, most=2):
        assert ", 8)" in planned(rows)
    assert ", 8)" in planned(rows)


def test_curves_size_their_tasks_by_the_frames(spark, sf001, monkeypatch):
    sizes = []
    monkeypatch.setattr(tj, "tasks_sized_for", lambda session, rows: sizes.append(rows) or tasks_sized_for(session, rows))
    assert tj.curves(spark, sf001).count() > 0
    assert sizes == [tj.read_table(spark, sf001, "sensor_frames").count()]
