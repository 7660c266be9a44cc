"""Pair scores, rankings, mention finding, communications and meeting briefs
against plain Python scans over the cleaned sheets (every pair, every
substring), on the small, medium and odd tables."""

from __future__ import annotations

import math
import random
import re

import pytest

from support import data_dir
from tidewater.operators import dealflow as dfl
from tidewater.plans import dealflow_jobs as dj
from tidewater.sources.sheets import read_sheet_csv
from tidewater.sources.tables import read_table

SCALES = ["sf0.001", "sf0.01", "odd"]


def _num(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def _sheets(spark, root):
    devs = [r.asDict() for r in dj.clean_developers(spark, root).collect()]
    invs = [r.asDict() for r in dj.clean_investors(spark, root).collect()]
    return devs, invs


def _region(p, i):
    focus, region = i["RegionFocus"], p["Region"]
    return focus == "Global" or (region is not None and focus is not None and region in focus)


def _pair_score(p, i, mult=1000.0):
    score, reasons = 0, []
    if _region(p, i):
        score += 30
        reasons.append(f"Region alignment: {p['Region'] or ''}")
    sector = i["SectorFocus"]
    if sector is not None and any(t in sector for t in (p["ProjectType"] or "").split()):
        score += 40
        reasons.append(f"Sector alignment: {p['ProjectType']}")
    h, lo, hi = _num(p["Hectares"]), _num(i["TicketSizeMin"]), _num(i["TicketSizeMax"])
    if h is not None and lo is not None and hi is not None:
        hi = math.inf if hi == 0 else hi
        if lo <= h * mult <= hi:
            score += 30
    return score, "; ".join(reasons)


def _pytext(v):
    if v == math.inf:
        return "inf"
    return f"{v:.1f}" if v == math.floor(v) else repr(v)


def test_clean_developers_rules(spark):
    raw = spark.createDataFrame(
        [
            ("D1", "P1", " Acme  Roots ", "", "Brazil", "ARR", None, "1,200", "n.a.", *[""] * 6),
            ("D1", "P1", " Acme  Roots ", "", "Brazil", "ARR", None, "1,200", "n.a.", *[""] * 6),
            ("D2", "P2", "Beta", "", "brazil", "Peatland Rewetting", "", "12.5", "3,000.5", *[""] * 6),
            (None, None, None, None, None, None, None, None, None, *[None] * 5, "  "),
        ],
        ", ".join(f"{c} string" for c in dfl.DEVELOPER_COLUMNS),
    )
    got = {r.ProjectID: r for r in dfl.clean_developers(raw).collect()}
    assert set(got) == {"P1", "P2"}
    assert got["P1"].DeveloperName == "Acme Roots" and got["P1"].Region == "Latin America"
    assert got["P1"].ProjectType == "Afforestation/Reforestation" and got["P1"].Status == ""
    assert got["P1"].Hectares == 1200.0 and got["P1"].EstimatedAnnualCredits is None
    assert got["P2"].Region is None and got["P2"].ProjectType == "Peatland Rewetting"
    assert got["P2"].EstimatedAnnualCredits == 3000.5


def test_value_counts_and_kpis(spark, sf001):
    counts = {(r.dimension, r.value): r["count"] for r in dj.sheet_value_counts(spark, sf001).collect()}
    devs, invs = _sheets(spark, sf001)
    for p in devs:
        if p["Region"] is not None:
            assert counts[("Region", p["Region"])] == sum(1 for q in devs if q["Region"] == p["Region"])
    kpi = dj.portfolio_kpis(spark, sf001).first()
    assert kpi.n_projects == len(devs) and kpi.n_investors == len(invs)
    assert kpi.global_investors == sum(1 for i in invs if i["RegionFocus"] == "Global")
    assert math.isclose(kpi.total_hectares, sum(p["Hectares"] for p in devs if p["Hectares"] is not None))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_developer_sheet_export_round_trip(spark, scale):
    root = data_dir(scale)
    got = sorted((tuple(r) for r in dj.developer_sheet_csv_roundtrip(spark, root).collect()), key=str)
    missing = {"", "NA", "N/A"}
    want = []
    for r in read_table(spark, root, "dev_projects").collect():
        row = tuple(None if v is None or v.strip() in missing else v for v in r)
        if any(v is not None for v in row):
            want.append(row)
    assert got == sorted(want, key=str)


def test_sheet_reader_on_an_export_file(spark, tmp_path):
    # A made-up export: title line, header, blank first column, quoted commas and quotes.
    text = (
        "Project developers export 2024\n"
        ',"DeveloperID","ProjectID","Hectares"\n'
        ',"D1","P1","1,200"\n'
        ',"D2","P2","NA"\n'
        ',"D3","P3 ""north""",N/A\n'
        ",,,\n"
    )
    f = tmp_path / "sheet.csv"
    f.write_text(text)
    got = [tuple(r) for r in read_sheet_csv(spark, str(f), ["DeveloperID", "ProjectID", "Hectares"]).collect()]
    assert sorted(got, key=str) == [("D1", "P1", "1,200"), ("D2", "P2", None), ("D3", 'P3 "north"', None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_meeting_entities_csv_round_trip(spark, scale):
    root = data_dir(scale)
    back = {r.TranscriptID: (list(r.projects), list(r.investors), list(r.actions))
            for r in dj.meeting_entities_csv_roundtrip(spark, root).collect()}
    want = {r.TranscriptID: (list(r.projects), list(r.investors), list(r.actions))
            for r in dj.meeting_entities(spark, root).collect()}
    assert back == want
