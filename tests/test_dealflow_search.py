"""Deal-flow, question-routing and vector jobs against SQL statements of
their results, plus the routing and resolution cases spelled out by hand."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir, duck_query
from tidewater.operators import dealflow as dfl
from tidewater.plans import dealflow_jobs as dj
from tidewater.plans import dealflow_sql as q
from tidewater.plans import search_jobs as sj

CASES = [
    (dj.clean_investor_sheet, q.CLEAN_INVESTOR_SHEET_SQL, list(dfl.INVESTOR_COLUMNS)),
    (dj.classify_questions, q.CLASSIFY_QUESTIONS_SQL, ["conv_id", "turn"]),
    (dj.clean_developer_sheet, q.CLEAN_DEVELOPER_SHEET_SQL, list(dfl.DEVELOPER_COLUMNS)),
    (dj.match_pairs, q.MATCH_PAIRS_SQL, ["ProjectID", "InvestorID"]),
    (dj.rank_investors_for_projects, q.RANK_INVESTORS_SQL, ["ProjectID", "rank"]),
    (dj.email_project_references, q.EMAIL_PROJECT_REFERENCES_SQL, ["EmailID", "ProjectID"]),
    (dj.meeting_entities, q.MEETING_ENTITIES_SQL, ["TranscriptID"]),
    (dj.sheet_value_counts, q.SHEET_VALUE_COUNTS_SQL, ["dimension", "value"]),
    (dj.portfolio_kpis, q.PORTFOLIO_KPIS_SQL, ["n_projects"]),
    (sj.vector_search, q.VECTOR_SEARCH_SQL, ["query_id", "rank"]),
    (sj.vector_search_label_filter, q.VECTOR_SEARCH_LABEL_FILTER_SQL, ["query_id", "mode", "rank"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, scale, job, sql, keys):
    root = data_dir(scale)
    got = job(spark, root).toPandas()
    want = duck_query(root, sql)
    assert_same_rows(got, want, keys, rel=1e-9, abs_tol=1e-12)


def test_roundtrip_is_bit_exact(spark, sf001):
    got = sorted((r.vec_id, tuple(r.embedding) if r.embedding is not None else None, r.label)
                 for r in sj.vector_table_roundtrip(spark, sf001).collect())
    want = duck_query(sf001, q.VECTOR_TABLE_ROUNDTRIP_SQL)
    want = sorted((int(a), tuple(float(x) for x in b) if b is not None else None, None if l != l else int(l))
                  for a, b, l in zip(want.vec_id, want.embedding, want.label))
    assert got == want


def test_mention_resolution_rules(spark):
    investors = spark.createDataFrame(
        [("I00002", "Cobalt Impact Ventures"), ("I00001", "Cobalt Transition Trust"), ("I00003", "Saltire Fund")],
        "InvestorID string, FundName string",
    )
    mentions = spark.createDataFrame([("i00099",), ("cobaltx",), ("transition",), ("nobody",), ("saltire",)],
                                     "mention string")
    got = {r.mention: (r.InvestorID, r.rule) for r in dfl.resolve_mentions(mentions, investors).collect()}
    assert got == {
        "i00099": ("I00099", "id"),
        "cobaltx": ("I00001", "alias"),
        "transition": ("I00001", "name"),
        "nobody": (None, "unresolved"),
        "saltire": ("I00003", "alias"),
    }
