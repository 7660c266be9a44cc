"""Answers to routed questions: each classified question joined to the job
its rule names, so a whole table of questions is answered in one plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators import dealflow as dfl
from tidewater.operators import matching as mt
from tidewater.operators import mentions as mn

KEY = ["conv_id", "turn", "intent", "target"]


def routed_answers(questions: DataFrame, projects: DataFrame, investors: DataFrame, emails: DataFrame,
                   meetings: DataFrame) -> DataFrame:
    """Rows ``conv_id, turn, intent, target, rank, answer_id, answer`` for
    questions of intents 1-6 (from :func:`tidewater.operators.questions.classify`):
    1 lists ARR projects in Latin America and 6 methane-reduction projects in
    Asia (exact type), 2 and 5 the investors ranked for the named project, 3
    the project's communication summary, 4 the next steps of the latest
    meeting with the named investor (resolved by id, alias or name)."""
    requests = questions.where(F.col("intent").isin(1, 6)).select(
        *KEY,
        F.when(F.col("intent") == 1, F.lit("Latin America")).otherwise(F.lit("Asia")).alias("region"),
        F.when(F.col("intent") == 1, F.lit("ARR")).otherwise(F.lit("Methane Reduction")).alias("project_type"),
        (F.col("intent") == 6).alias("exact"),
    )
    listed = dfl.filter_projects(projects, requests)
    w = Window.partitionBy(*KEY).orderBy("ProjectID", "DeveloperName")
    by_filter = listed.select(*KEY, F.row_number().over(w).alias("rank"), F.col("ProjectID").alias("answer_id"),
                              F.col("DeveloperName").alias("answer"))

    asked = questions.where(F.col("intent").isin(2, 3, 5)).select(*KEY, F.upper("entity").alias("ProjectID"))
    ranked = mt.rank_investors(projects, investors)
    by_rank = asked.where(F.col("intent") != 3).join(ranked, on="ProjectID").select(
        *KEY, "rank", F.col("InvestorID").alias("answer_id"),
        F.concat_ws("; ", F.col("FundName"), F.array_join("reasons", "; ")).alias("answer"))

    entities = mn.meeting_entities(meetings, projects, investors)
    summary = mn.project_communications(projects, emails, meetings, entities)
    by_summary = asked.where(F.col("intent") == 3).join(summary, on="ProjectID").select(
        *KEY, F.lit(1).alias("rank"), F.col("ProjectID").alias("answer_id"),
        F.format_string("%d emails, %d meetings; contacts: %s", F.col("email_count"), F.col("meeting_count"),
                        F.array_join("key_contacts", ", ")).alias("answer"))

    who = questions.where(F.col("intent") == 4).select(*KEY, F.lower("entity").alias("mention"))
    resolved = who.join(dfl.resolve_mentions(who.select("mention").distinct(), investors), on="mention")
    briefs = mn.latest_meeting_briefs(investors, meetings, entities, projects)
    by_brief = resolved.join(briefs, on="InvestorID").select(
        *KEY, F.lit(1).alias("rank"), F.col("TranscriptID").alias("answer_id"),
        F.array_join("next_steps", "\n").alias("answer"))
    return by_filter.unionByName(by_rank).unionByName(by_summary).unionByName(by_brief).select(
        *KEY, F.col("rank").cast("int"), "answer_id", "answer")
