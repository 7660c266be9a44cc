"""The corpus operators over the ``documents`` table of a folder, as named results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import read_table
from tidewater.llm.fingerprints import fingerprints_with_edits
from tidewater.llm.labelled import fold
from tidewater.llm.licences import scan_licences
from tidewater.llm.line_templates import drop_recurring_lines
from tidewater.llm.manifest import digest, folded, proof_digest, with_proofs
from tidewater.llm.minhash import minhash_components
from tidewater.llm.near_duplicates import near_duplicate_components
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_model import score_quality, train_quality_model
from tidewater.llm.quality_rules import apply_quality_rules
from tidewater.llm.repeats import without_repeats
from tidewater.llm.toxicity import build_index, score_toxicity
from tidewater.llm.tokens import decode_bytes, encode_bytes, tokenizer_file
from tidewater.llm.whitening import fit_whitening, on_grid, usable, whiten


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited form, with their likeness."""
    return fingerprints_with_edits(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, packed into sequences of at most 2048."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).drop("ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents are or name."""
    return scan_licences(read_table(spark, folder, "documents"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and digests of its ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_bytes(read_table(spark, folder, "documents"), ranks)
    digests = encoded.select(
        "doc_id",
        F.shiftright(F.octet_length("ids"), 2).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        "ids",
    )
    return decode_bytes(digests, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of every fifth fold are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_quality_model(docs, labels, fold(F.col("doc_id"), 5) != 0)
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of every third fold are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    index = build_index(docs, labels, fold(F.col("doc_id"), 3) != 1)
    return score_toxicity(docs, index).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "evidence",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicate_components(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that occur twice."""
    return without_repeats(read_table(spark, folder, "documents"))[0].drop("key")


def line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines whose template recurs."""
    return drop_recurring_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The digest tree over all documents, with a tampering trial: about every
    seventh document is checked with another length, which must break its proof."""
    docs = read_table(spark, folder, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 7 == 0
    changed = digest(*fields[:3], F.col("n_chars") + 1, fields[4])
    leaves = docs.select(
        "doc_id", "lang", digest(*fields).alias("leaf"), F.when(tampered, changed).alias("changed")
    )
    proven = with_proofs(leaves, "leaf", "lang", ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        folded(F.coalesce("changed", "leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading components, each scaled to variance one,
    with its distance from the mean and what the components explain."""
    rows = usable(read_table(spark, folder, "embeddings"), "embedding")
    rows = rows.select("vec_id", on_grid(F.col("embedding"), 64, 1_000_000).alias("x"))
    model, error = fit_whitening(rows, "x", 16)
    sums = F.array(*[F.lit(s) for s in model.sums.tolist()]).cast("array<bigint>")
    squares = F.transform(F.zip_with("x", sums, lambda x, s: model.n * x.cast("long") - s), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)  # null beyond the range of a long
    shares = F.array(*[F.lit(v / model.total) for v in model.variances.tolist()]).cast("array<double>")
    return (
        whiten(rows.withColumn("deviation", deviation), "x", model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
        .select(
            "vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
            "whitened", shares[F.col("k")].alias("explained"), F.lit(error).alias("identity_error"),
        )
    )


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents alike in their word pairs; the first of each is kept."""
    groups = minhash_components(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
