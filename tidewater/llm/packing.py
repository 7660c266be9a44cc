"""Pack token ids into training sequences without mixing documents.

A document of n tokens is cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then the binary digits of the rest.
Each piece is a sequence of its own, and sequences of equal length form a
bucket, from which batches are drawn.  So there is no padding, no sequence
crosses documents, and nothing has to be sorted or shuffled to pack.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import id_and_text
from tidewater.llm.tokens import map_texts, shared_encoder, word_encoder

MAX_LENGTH = 2048
END_ID = 1


def binary_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Lengths of the pieces of ``n`` tokens, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = MAX_LENGTH,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize every whole text, end it with ``end_id`` and cut it into sequences.

    One row per piece: ``doc_id``, ``start`` (ids before it in its document),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` (unique), ``offset`` (0: a piece fills its sequence) and
    ``bucket`` (the length's power of two).  ``max_length`` is a power of two.
    A null or empty text gives one piece that holds only ``end_id``.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = shared_encoder(docs.sparkSession, word_encoder, file.read())
    end = np.array([end_id], "<u4").tobytes()
    piece = pa.struct([("start", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64())])

    def build() -> Callable[[list], list[pa.Array]]:
        encode = encoder()

        def cut(text: bytes) -> list[dict]:
            ids, at, found = encode(text) + end, 0, []
            for length in binary_lengths(len(ids) // 4, max_length):
                part = ids[4 * at : 4 * (at + length)]
                found.append({"start": at, "ids": part, "ids_crc32": zlib.crc32(part)})
                at += length
            return found

        return lambda texts: [pa.array([cut(t) for t in texts], pa.list_(piece))]

    rows = id_and_text(docs, id_col, text_col).select("doc_id", F.encode("text", "UTF-8").alias("utf8"))
    pieces = map_texts(rows, "utf8", {"pieces": "array<struct<start: bigint, ids: binary, ids_crc32: bigint>>"}, build)
    length = F.shiftright(F.octet_length("piece.ids"), 2).cast("long")
    return (
        pieces.withColumn(
            "doc_tokens", F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + F.shiftright(F.octet_length(p["ids"]), 2))
        )
        .select("doc_id", "doc_tokens", F.explode("pieces").alias("piece"))
        .select(
            "doc_id",
            F.col("piece.start").alias("start"),
            length.alias("length"),
            F.col("piece.ids").alias("ids"),
            F.col("piece.ids_crc32").alias("ids_crc32"),
            "doc_tokens",
            F.monotonically_increasing_id().alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
            F.log2(length).cast("int").alias("bucket"),
        )
    )
