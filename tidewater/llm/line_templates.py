"""Drop lines whose template recurs across documents.

Lines are parsed by a tree of fixed depth: number of tokens, leading tokens,
then the rest of the line.  Tokens with a digit always count as variable.  For
other variable fields the tree branches once more: the rest is cut into four
stretches, and a line also goes down a branch for each stretch left open.  So
lines that differ in one field meet, and every line takes at most five
branches, whatever the other lines are; only hashes of templates are counted.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import free_name, let, stored

LEADING = 3
STRETCHES = 4
MIN_TOKENS_TO_OPEN = 8
MIN_DOCUMENTS = 10
VARIABLE = r"(?<!\S)[^\s\d]*+\d\S*"
WORD = r"\p{L}"


def has_word(tokens: Column) -> Column:
    """Whether any of the masked tokens is a fixed word."""
    return F.exists(tokens, lambda t: F.regexp_like(t, F.lit(WORD)))


def templates(line: Column) -> Column:
    """Hashes of a line's templates: the line with variables masked, and with
    each stretch of its tail left open.  None for a line without tokens.

    A template needs a fixed word.  A line without any, such as a row of
    numbers, has only its exact text as template.
    """

    def of_tokens(tokens: Column) -> Column:
        n = F.size(tokens)
        head = F.xxhash64(n, F.slice(tokens, 1, LEADING))
        tail = n - LEADING

        def stretch(k: int) -> Column:
            begin = F.floor(tail * k / STRETCHES).cast("int")
            size = F.floor(tail * (k + 1) / STRETCHES).cast("int") - begin
            part = F.slice(tokens, begin + LEADING + 1, size)
            return F.struct(F.xxhash64(part).alias("hash"), has_word(part).alias("word"))

        def branches(parts: Column) -> Column:
            each = [F.get(parts, F.lit(k)) for k in range(STRETCHES)]
            hashes, words = [part["hash"] for part in each], [part["word"] for part in each]
            leads = has_word(F.slice(tokens, 1, LEADING))
            opened = [
                F.when(reduce(or_, words[:k] + words[k + 1 :], leads), F.xxhash64(head, F.lit(k), *hashes[:k], *hashes[k + 1 :]))
                for k in range(STRETCHES)
            ]
            return F.array_compact(F.array(F.xxhash64(head, *hashes), *opened))

        exact = F.array(F.xxhash64(n, tokens))
        open_too = let(F.array(*[stretch(k) for k in range(STRETCHES)]), branches)
        return F.when(n == 0, F.array().cast("array<bigint>")).when(n < MIN_TOKENS_TO_OPEN, exact).otherwise(open_too)

    def of_masked(masked: Column) -> Column:
        tokens = F.filter(F.split(masked, r"\s+"), lambda t: t != "")
        exact = F.when(~F.regexp_like(masked, F.lit(r"\S")), F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(F.lit(0), line)))
        return F.when(F.regexp_like(masked, F.lit(WORD)), let(tokens, of_tokens)).otherwise(exact)

    return let(F.regexp_replace(line, VARIABLE, "<*>"), of_masked)


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove from ``text`` the lines that follow a template found in at least
    ``min_documents`` documents with different texts.

    All rows and columns stay, and ``n_dropped_lines`` is added (or replaced).  A document
    of which nothing would be left keeps its lines: it is a copy or a bare
    notice, for document-level steps to judge.  Lines without
    tokens stay; a null text stays null.  Rows with the same id and text are
    one document.
    """
    key = F.xxhash64("doc_id", "text")
    lines = docs.select(key.alias("row"), F.xxhash64("text").alias("copy"), F.split("text", "\n").alias("lines"))
    found = lines.select("row", "copy", F.posexplode(F.transform("lines", templates)).alias("line", "templates"))
    found = stored(found.select("row", "copy", "line", F.explode("templates").alias("template")), "line-templates")

    # Each text counts once for a template, however often it repeats the line or is copied.
    documents = found.select("copy", "template").distinct().groupBy("template").agg(F.count("*").alias("documents"))
    recurring = found.select("row", "line", "template").join(documents.where(F.col("documents") >= min_documents), "template")
    row, numbers, rest = (free_name(docs, name) for name in ("row", "dropped", "kept"))
    dropped = recurring.groupBy(F.col("row").alias(row)).agg(F.collect_set("line").alias(numbers))

    kept = F.array_join(
        F.filter(F.split("text", "\n"), lambda s, i: ~F.array_contains(numbers, i)), "\n"
    )
    joined = docs.withColumn(row, key).join(dropped.hint("shuffle_hash"), row, "left").withColumn(
        rest, F.when(F.col(numbers).isNotNull(), kept)
    )
    enough = F.regexp_like(rest, F.lit(r"\S"))
    return joined.select(
        *[F.when(enough, F.col(rest)).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "n_dropped_lines"],
        F.when(enough, F.size(numbers)).otherwise(0).cast("long").alias("n_dropped_lines"),
    )
