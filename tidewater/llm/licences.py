"""Find documents that are licence texts or carry licence notices.

A text is brought to a canonical form (case, punctuation, white space,
copyright lines and equivalent spellings no longer matter), hashed whole, and
joined on that digest to a table of known licences.  The same lookup runs over
single lines, sentences and SPDX identifiers, which finds notices and the
headers of source files inside longer documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import id_and_text, let
from tidewater.llm.licence_texts import known_licences, known_notices

# Lines that state who holds the copyright since when, and the addresses that licences
# gave for their publisher over the years.  Terms that mention copyright are no statements.
YEAR = r"[<\[({]*(?:\d{4}|yyyy|year)\b"
COPYRIGHT_LINES = (
    rf"(?im)^\W*(?:copyright\s*(?:\(c\)|©|{YEAR})|(?:\(c\)|©)\s*(?:copyright\b|{YEAR})|all rights reserved\W*$"
    r"|(?-i:Copyright\s+(?:by\s|(?!(?:Holder|Owner|Notice|Licen[cs]e|Law|And|Act|Treaty|Statement)s?\b)\p{Lu}\p{Ll}))).*$"
    r"|\b(?:51 Franklin|59 Temple|675 Mass)\b[^;]{0,70}?\bUSA\b"
)

# Spellings that licence texts use for the same thing, as whole words without punctuation.
EQUIVALENTS = (
    (" licence", " license"),
    (" licencing", " licensing"),
    (" sub licens", " sublicens"),
    (" sublicenc", " sublicens"),
    (" non infringement ", " noninfringement "),
    (" merchantibility ", " merchantability "),
    (" https ", " "),
    (" http ", " "),
)

# Texts and pieces without these words can't hold or be one of the known notices.
MENTIONS_LICENCE = r"(?i)licen[cs]e|public domain|\b(?:under|gnu)\s+(?:the\s+)?(?:terms\s+of\s+the\s+)?(?:cc|mit|apache|mpl|l?gpl|gfdl)"

# Where a sentence begins: after an end mark and white space, before a letter; or at a line without words.
SENTENCE_BEGIN = r"(?<=[.!?][\"')\]]{0,1}\s)(?=[^\p{L}\p{N}]*+\p{L})|(?<=\n)(?=[^\p{L}\p{N}\n]*+\n)"
# What a sentence may have before its first word: marks, and lines on the copyright.
BEFORE_SENTENCE = r"(?i)^(?:[^\p{L}\p{N}(©]*+(?:copyright\b|\(c\)|©|all rights reserved)[^\n]*\n)*[^\p{L}\p{N}]*"
# "... is licensed under": the notice begins after the verb, whatever the subject.
SUBJECT = r"(?is)^.*\b(?:is|are)\s+(?=(?:licen[cs]ed|released|distributed|(?:made\s+)?available)\s+under\b)"
SPDX = r"(?i)SPDX-License-Identifier:(.*)"
SPDX_ID = r"([A-Za-z0-9][\w.-]*)"


def newlines(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n")))


def with_pieces(rows: DataFrame) -> DataFrame:
    """``row``, ``at`` and ``piece``: what of each ``text`` may be a notice, with
    the number of the line it begins in."""
    lines = rows.select("row", F.posexplode(F.split("text", "\n")).alias("at", "piece"))
    sentences = rows.select("row", F.posexplode(F.split("text", SENTENCE_BEGIN)).alias("nth", "piece"))
    before = Window.partitionBy("row").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.coalesce(F.sum(newlines(F.col("piece"))).over(before), F.lit(0)).alias("at")
    both = lines.unionByName(sentences.select("row", begun, "piece"))
    both = both.where(F.regexp_like("piece", F.lit(MENTIONS_LICENCE)))

    def found(skipped: Column, piece: Column) -> Column:
        return F.struct((F.col("at") + newlines(skipped)).alias("at"), piece.alias("piece"))

    subject = F.regexp_extract("piece", SUBJECT, 0)
    each = F.array(
        found(F.regexp_extract("piece", BEFORE_SENTENCE, 0), F.col("piece")),
        found(subject, F.substring("piece", F.length(subject) + 1, F.length("piece"))),
    )
    names = F.regexp_extract_all(F.regexp_extract("piece", SPDX, 1), F.lit(SPDX_ID))
    named = lines.select("row", F.col("at").cast("long").alias("at"), F.explode(names).alias("name"))
    return (
        both.select("row", F.inline(F.when(subject != "", each).otherwise(F.slice(each, 1, 1))))
        .unionByName(named.select("row", "at", F.concat(F.lit("SPDX-License-Identifier: "), "name").alias("piece")))
    )


def canonical(text: Column) -> Column:
    """The form in which equivalent licence texts are equal."""
    body = F.replace(F.regexp_replace(text, COPYRIGHT_LINES, ""), F.lit("&"), F.lit(" and "))
    words = F.regexp_replace(body, r"[^\p{L}\p{N}]+", " ")
    form = F.concat(F.lit(" "), F.lower(words), F.lit(" "))
    for spelling, instead in EQUIVALENTS:
        form = F.replace(form, F.lit(spelling), F.lit(instead))
    return F.trim(form)


def digest(text: Column) -> Column:
    """Digest of the canonical form; null when nothing is left of the text."""
    return let(canonical(text), lambda form: F.when(form != "", F.sha2(form, 256)))


def known_digests(spark: SparkSession) -> DataFrame:
    """``digest``, ``licence`` and ``whole`` of the known texts and notices:
    some thousand rows, the same for any input."""
    rows = [(name, text, True) for name, text in known_licences()]
    rows += [(name, text, False) for name, text in known_notices()]
    known = spark.createDataFrame(rows, "licence string, body string, whole boolean")
    return known.select(digest(F.col("body")).alias("digest"), "licence", "whole").dropDuplicates(["digest", "whole"])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Look up every whole text, its lines and its sentences among the known licences.

    One row per input row: ``doc_id``, ``text_digest`` (null for a text without
    words), ``text_licence`` (the licence that the whole text is, or null),
    ``notices`` (licences named by notices inside, sorted, each once) and
    ``n_notice_lines`` (lines in which one begins).  Repeated rows give repeated results.
    """
    rows = id_and_text(docs, id_col, text_col).withColumn("row", F.xxhash64("doc_id", "text"))
    known = known_digests(docs.sparkSession)
    mentioning = rows.select("row", "text").where(F.regexp_like("text", F.lit(MENTIONS_LICENCE))).dropDuplicates(["row"])
    noted = (
        with_pieces(mentioning)
        .select("row", "at", digest(F.col("piece")).alias("digest"))
        .join(F.broadcast(known.where("not whole")), "digest")
        .select("row", "at", "licence")
        .distinct()
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("licence")).alias("notices"), F.countDistinct("at").alias("n_notice_lines"))
    )
    whole = known.select(F.col("digest").alias("text_digest"), F.col("licence").alias("text_licence"))
    return (
        rows.select("row", "doc_id", digest(F.col("text")).alias("text_digest"))
        .join(F.broadcast(whole), "text_digest", "left")
        .join(noted, "row", "left")
        .select(
            "doc_id",
            "text_digest",
            "text_licence",
            F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
            F.coalesce("n_notice_lines", F.lit(0)).cast("long").alias("n_notice_lines"),
        )
    )
