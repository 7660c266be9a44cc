"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a Spark SQL expression over one text, every rule a row
(measure, least, most) of `RULES`.  No Python function runs on the rows and
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import WORD, id_and_text, let

WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on are as with be at by this from or have an they which you "
    "le la les de des du et un une dans que qui est pour sur par au avec en ce il "
    "der die das und den von zu mit sich dem nicht ein eine einen als auch auf für im ist "
    "el los las del y por con una su para como más lo se no al es"
).split()

# (measure, least, most); None leaves a side open.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.03, None),
    ("duplicate_line_share", None, 0.5),
)


def repeated_words(words: Column) -> Column:
    """Number of words inside 8-word windows that occur twice or more in the
    text, the first occurrence included."""
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )

    def covered(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def starts(p: Column) -> Column:
            again = F.filter(
                p,
                lambda s, k: F.coalesce(s["x"] == F.get(p, k - 1)["x"], F.lit(False))
                | F.coalesce(s["x"] == F.get(p, k + 1)["x"], F.lit(False)),
            )
            return F.sort_array(F.transform(again, lambda s: s["i"]))

        return F.aggregate(
            let(pairs, starts),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(
                i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")
            ),
            lambda acc: acc["n"],
        )

    return F.when(F.size(words) < 2, 0).when(F.size(words) <= WINDOW, 0).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    )


def measures(text: Column) -> Column:
    """Counts of one text as a struct; all are 0 for the empty text."""
    lines = F.filter(F.split(text, "\n"), lambda s: F.regexp_like(s, F.lit(WORD)))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda s: F.struct(F.size(s).alias("n"), F.size(F.array_distinct(s)).alias("d"))).alias("lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words)


def passes(rules: Sequence[tuple[str, float | None, float | None]] = RULES) -> Column:
    """One boolean expression for a table of thresholds."""
    verdict = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            verdict = verdict & (F.col(name) >= least)
        if most is not None:
            verdict = verdict & (F.col(name) <= most)
    return verdict


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[tuple[str, float | None, float | None]] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measure every text and judge it by ``rules``.

    One row per input row: ``doc_id``, the counts, the ratios that rules name,
    ``base_failed`` (under 20 words, or over 30 % of them in repeated 8-word
    windows) and ``kept``.  A null or empty text has no words and fails.
    """
    m = F.col("m")
    words = F.greatest(m["n_words"], F.lit(1))
    n_lines = F.greatest(m["lines"]["n"], F.lit(1))
    dup_lines = (m["lines"]["n"] - m["lines"]["d"]).cast("long")
    measured = id_and_text(docs, id_col, text_col).select("doc_id", measures(F.col("text")).alias("m"))
    return measured.select(
        "doc_id",
        m["n_words"].alias("n_words"),
        m["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        dup_lines.alias("n_dup_lines"),
        m["n_repeat_words"].alias("n_repeat_words"),
        ((m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])).alias("base_failed"),
        (m["word_chars"] / words).alias("mean_word_chars"),
        (m["n_symbols"] / words).alias("symbols_per_word"),
        (m["n_stop_words"] / words).alias("stop_word_share"),
        (dup_lines / n_lines).alias("duplicate_line_share"),
    ).withColumn("kept", ~F.col("base_failed") & passes(rules))
