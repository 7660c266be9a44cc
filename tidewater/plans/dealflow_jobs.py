"""Deal-flow and question jobs: each takes (spark, folder of raw tables) and
returns its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import answers as an
from tidewater.operators import corpus as cp
from tidewater.operators import dealflow as dfl
from tidewater.operators import matching as mt
from tidewater.operators import mentions as mn
from tidewater.operators import questions as qs
from tidewater.operators import search as se
from tidewater.operators.ordering import with_positions
from tidewater.session import table_path
from tidewater.sources import sheets as sh
from tidewater.sources.sinks import write_table
from tidewater.sources.tables import read_table


def clean_investor_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw investor sheet and write the clean investors table."""
    out = dfl.clean_investors(read_table(spark, root, "fund_investors"))
    return write_table(out, table_path(spark, "clean_investors"))


def classify_questions(spark: SparkSession, root: str) -> DataFrame:
    """Intent, named entity and answering job of every user question."""
    users = read_table(spark, root, "conversations").where(F.col("role") == "user")
    return qs.classify(users).select("conv_id", "turn", "intent", "entity", "target")


def clean_developers(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned developer sheet, materialised once: the jobs below use it
    in several branches, and a stored table keeps the long text-cleaning
    expressions out of every branch's plan."""
    return dfl.clean_developers(read_table(spark, root, "dev_projects")).checkpoint(eager=True)


def clean_investors(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned investor sheet, materialised once (see :func:`clean_developers`)."""
    return dfl.clean_investors(read_table(spark, root, "fund_investors")).checkpoint(eager=True)


def clean_developer_sheet(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw developer sheet and write the clean developers table."""
    out = dfl.clean_developers(read_table(spark, root, "dev_projects"))
    return write_table(out, table_path(spark, "clean_developers"))


def match_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Project-investor pairs scoring above 0.3, with their reasons; written as the matches table."""
    out = mt.match_pairs(clean_developers(spark, root), clean_investors(spark, root))
    return write_table(out, table_path(spark, "project_investor_matches"))


def rank_investors_for_projects(spark: SparkSession, root: str) -> DataFrame:
    """Every project's investors ranked by sector family, ticket fit and region."""
    return mt.rank_investors(clean_developers(spark, root), clean_investors(spark, root))


def email_project_references(spark: SparkSession, root: str) -> DataFrame:
    """Project ids each mail body cites, one row per (mail, project)."""
    emails = mn.distinct_emails(read_table(spark, root, "mail_messages"))
    return mn.email_references(emails, clean_developers(spark, root))


def meeting_entities(spark: SparkSession, root: str) -> DataFrame:
    """Projects, investors and action words named in each meeting transcript."""
    meetings = mn.distinct_meetings(read_table(spark, root, "meeting_transcripts"))
    return mn.meeting_entities(meetings, clean_developers(spark, root), clean_investors(spark, root))


def project_communications(spark: SparkSession, root: str) -> DataFrame:
    """Per project: mail and meeting counts, key contacts, last activities and actions."""
    projects = clean_developers(spark, root)
    emails = mn.distinct_emails(read_table(spark, root, "mail_messages"))
    meetings = mn.distinct_meetings(read_table(spark, root, "meeting_transcripts")).checkpoint(eager=True)
    # Entities and mail references each feed three branches; storing them once
    # keeps the term search from running once per branch.
    entities = mn.meeting_entities(meetings, projects, clean_investors(spark, root)).checkpoint(eager=True)
    refs = mn.email_references(emails, projects).checkpoint(eager=True)
    return mn.project_communications(projects, emails, meetings, entities, refs=refs)


def latest_meeting_briefs(spark: SparkSession, root: str) -> DataFrame:
    """Per investor: the latest meeting naming it, its projects, actions and next steps."""
    projects = clean_developers(spark, root)
    investors = clean_investors(spark, root)
    meetings = mn.distinct_meetings(read_table(spark, root, "meeting_transcripts")).checkpoint(eager=True)
    entities = mn.meeting_entities(meetings, projects, investors)
    return mn.latest_meeting_briefs(investors, meetings, entities, projects)


def sheet_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of project regions and types, investor sectors and matches
    per project, most frequent first; missing values are not counted."""
    projects = clean_developers(spark, root)
    investors = clean_investors(spark, root)
    matches = mt.match_pairs(projects, investors)
    values = (
        projects.select(F.lit("Region").alias("dimension"), F.col("Region").alias("value"))
        .unionByName(projects.select(F.lit("ProjectType").alias("dimension"), F.col("ProjectType").alias("value")))
        .unionByName(investors.select(F.lit("SectorFocus").alias("dimension"), F.col("SectorFocus").alias("value")))
        .unionByName(matches.select(F.lit("MatchesPerProject").alias("dimension"), F.col("ProjectID").alias("value")))
    )
    return values.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("count")
    )


def portfolio_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row: projects, investors, mails and meetings counted, total
    hectares and credits, mean minimum ticket (currencies not converted) and
    the number of investors with a global focus."""
    projects = clean_developers(spark, root).agg(
        F.count(F.lit(1)).alias("n_projects"),
        F.sum("Hectares").alias("total_hectares"),
        F.sum("EstimatedAnnualCredits").alias("total_credits"),
    )
    investors = clean_investors(spark, root).agg(
        F.count(F.lit(1)).alias("n_investors"),
        F.avg("TicketSizeMin").alias("mean_min_ticket"),
        F.count_if(F.col("RegionFocus") == "Global").alias("global_investors"),
    )
    mails = mn.distinct_emails(read_table(spark, root, "mail_messages")).agg(F.count(F.lit(1)).alias("n_emails"))
    meetings = mn.distinct_meetings(read_table(spark, root, "meeting_transcripts")).agg(
        F.count(F.lit(1)).alias("n_meetings"))
    one = F.lit(1).alias("_one")
    joined = projects.select("*", one)
    for part in (investors, mails, meetings):
        joined = joined.join(part.select("*", one), on="_one")
    return joined.select("n_projects", "n_investors", "n_emails", "n_meetings", "total_hectares", "total_credits",
                         "mean_min_ticket", "global_investors")


def search_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every project, investor, mail, meeting and match as a 'Label: value'
    document with its lexical embedding; written partitioned by source."""
    projects, investors = clean_developers(spark, root), clean_investors(spark, root)
    emails = mn.distinct_emails(read_table(spark, root, "mail_messages")).checkpoint(eager=True)
    meetings = mn.distinct_meetings(read_table(spark, root, "meeting_transcripts")).checkpoint(eager=True)
    entities = mn.meeting_entities(meetings, projects, investors)
    refs = mn.email_references(emails, projects)
    docs = cp.build_corpus(projects, investors, emails, refs, meetings, entities, mt.match_pairs(projects, investors))
    return write_table(cp.with_embedding(docs, "text"), table_path(spark, "search_corpus"), partition_by=["source"])


def _questions(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "conversations").where(F.col("role") == "user")
    return qs.classify(users).checkpoint(eager=True)


def answer_open_questions(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Questions no rule routes, answered by the ``k`` corpus documents most
    similar to them: conv_id, turn, rank, source, id, score."""
    questions = _questions(spark, root).where(F.col("intent") == 7)
    keyed = with_positions(questions.select("conv_id", "turn", "text"), [], ["conv_id", "turn"], "q_key")
    keyed = keyed.checkpoint(eager=True)
    query_vecs = cp.embed_text(keyed, "q_key", "text").select(
        F.col("q_key").alias("vec_id"), F.lit(0).alias("label"), "embedding")
    corpus = search_corpus(spark, root)
    doc_vecs = corpus.select(F.col("doc_key").alias("vec_id"), F.lit(0).alias("label"), "embedding")
    hits = se.top_k_matches(query_vecs, doc_vecs, k)
    return (
        hits.join(keyed.select(F.col("q_key").alias("query_id"), "conv_id", "turn"), on="query_id")
        .join(corpus.select(F.col("doc_key").alias("vec_id"), "source", "id"), on="vec_id")
        .select("conv_id", "turn", "rank", "source", "id", "score")
    )


def answer_routed_questions(spark: SparkSession, root: str) -> DataFrame:
    """Questions routed by rules 1-6, joined to the job that answers them
    (see :func:`tidewater.operators.answers.routed_answers`)."""
    questions = _questions(spark, root).where(F.col("intent") <= 6)
    projects, investors = clean_developers(spark, root), clean_investors(spark, root)
    meetings = mn.distinct_meetings(read_table(spark, root, "meeting_transcripts")).checkpoint(eager=True)
    emails = mn.distinct_emails(read_table(spark, root, "mail_messages"))
    return an.routed_answers(questions, projects, investors, emails, meetings)


def developer_sheet_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the raw developer sheet as a spreadsheet export and read it back
    with the sheet reader (empty, 'NA' and 'N/A' cells come back missing)."""
    path = table_path(spark, "developer_sheet_export")
    sh.write_sheet_csv(read_table(spark, root, "dev_projects"), path)
    return sh.read_sheet_csv(spark, path, dfl.DEVELOPER_COLUMNS)


def meeting_entities_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the meeting entities table as CSV (lists as JSON text) and read it back."""
    path = table_path(spark, "meeting_entities_csv")
    entities = meeting_entities(spark, root)
    sh.write_csv_nested(entities, path)
    return sh.read_csv_nested(spark, path, entities.schema)
