"""Token ids of whole texts with the ``tokenizers`` library, and back to bytes.

Texts travel to Python as UTF-8 bytes in Arrow batches.  A text is cut into
units at white space, where no token can span, and each Python worker encodes a
unit once and keeps its ids in a bounded cache; the texts' ids are then joined from
the cache.  Ids travel as little-endian unsigned 32-bit integers.

Vocabulary files are read on the driver, once, and reach the executors by
broadcast: they hold a fixed number of entries, whatever the tables hold.
"""

from __future__ import annotations

import base64
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tidewater.llm.arrow import map_arrow
from tidewater.llm.common import id_and_text

# The split pattern published with the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MAX_CACHED_UNITS = 700_000

SPACES = rb" \t\n\r\x0b\x0c"
SPACED_UNIT = re.compile(rb" ?[^%s]+|[%s]+(?![^%s])|[%s]+" % (SPACES, SPACES, SPACES, SPACES))
# UTF-8 of white space beyond ASCII: U+0085, 00A0, 1680, 2000-200A, 2028, 2029, 202F, 205F, 3000.
WIDE_SPACE = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself if printable, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


BYTE_CHARACTERS = dict(enumerate(byte_characters()))


def as_characters(data: bytes) -> str:
    """Bytes in the spelling of byte-level vocabularies."""
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


def unicode_spaces(pattern: str) -> str:
    """``pattern`` with white space as Unicode defines it, as the tokenizer libraries do."""
    return pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")


class Ids(dict):
    """Packed ids by unit of text; a unit met first is encoded, and the cache
    starts anew when it is full, so its memory is bounded."""

    def __init__(self, encode: Callable):
        super().__init__()
        self.encode = encode

    def __missing__(self, unit):
        if len(self) >= MAX_CACHED_UNITS:
            self.clear()
        ids = self[unit] = self.encode(unit)
        return ids


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return array("I", ids).tobytes()


def piece_ids(model: BPE) -> Ids:
    """Ids by piece, a match of a split pattern, from the library's model."""

    def encode(piece: str) -> bytes:
        spelled = piece if piece.isalpha() and piece.isascii() else as_characters(piece.encode())
        return packed([token.id for token in model.tokenize(spelled)])

    return Ids(encode)


def shared_encoder(spark: SparkSession, build: Callable, *args) -> Callable[[], Callable[[bytes], bytes]]:
    """A function that gives tasks the encoder ``build(*args)``.

    The arguments are a broadcast dict, which lives as long as its Python
    worker.  The first task that runs there adds the encoder, and later ones
    share its vocabulary and cache.
    """
    kept = spark.sparkContext.broadcast({"args": args})

    def encoder() -> Callable[[bytes], bytes]:
        state = kept.value
        if "encoder" not in state:
            state["encoder"] = build(*state["args"])
        return state["encoder"]

    return encoder


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merges_of(ranks: dict[bytes, int]) -> list[tuple[str, str]]:
    """Each way to put a token together from two others, by the token's rank."""
    spelled = {token: as_characters(token) for token in ranks}
    return [
        (spelled[token[:cut]], spelled[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]


def byte_level_encoder(ranks: dict[bytes, int], merges: list[tuple[str, str]]) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to packed ids, each match of the split
    pattern encoded separately."""
    vocab = {as_characters(token): rank for token, rank in ranks.items()}
    pieces = piece_ids(BPE(vocab=vocab, merges=merges, ignore_merges=True))
    matches = regex.compile(unicode_spaces(SPLIT_PATTERN)).findall

    def encode(unit: bytes) -> bytes:
        text = unit.decode()
        word = text[text[0] == " " :]
        if word.isalpha():
            return pieces[text]
        if word[:-1].isalpha() and word[-1] in ".,":
            return pieces[text[:-1]] + pieces[text[-1]]
        return b"".join(map(pieces.__getitem__, matches(text)))

    units = Ids(encode)

    def run(text: bytes) -> bytes:
        if WIDE_SPACE.search(text):  # such a space may continue a run across units
            return b"".join(map(pieces.__getitem__, matches(text.decode())))
        return b"".join(map(units.__getitem__, SPACED_UNIT.findall(text)))

    return run


def word_encoder(definition: str) -> Callable[[bytes], bytes]:
    """A function from UTF-8 text to packed ids for a tokenizer file that drops
    white space, so that words are independent.

    Most words need only lower case and the file's own split pattern before
    the library's model; others (not in normal form, or with a letter whose
    lower case depends on its place) take the library's whole path.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    parts = json.loads(definition)
    steps = [s["type"] for s in (parts["normalizer"] or {}).get("normalizers", [])]
    split = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    if steps != ["NFC", "Replace", "Lowercase"] or not split.get("invert") or split.get("behavior") != "Removed":
        raise ValueError("the tokenizer file must lower-case and keep only matches of its split pattern")
    matches = regex.compile(unicode_spaces(split["pattern"]["Regex"])).findall
    pieces = piece_ids(tokenizer.model)

    def encode(unit: bytes) -> bytes:
        word = unit.decode()
        if "Σ" in word or not unicodedata.is_normalized("NFC", word):
            return packed(tokenizer.encode(word, add_special_tokens=False).ids)
        word = word.lower()
        if word.isalpha():
            return pieces[word]
        if word[:-1].isalpha() and word[-1] in ".,":
            return pieces[word[:-1]] + pieces[word[-1]]
        return b"".join(map(pieces.__getitem__, matches(word)))

    units = Ids(encode)
    return lambda text: b"".join(map(units.__getitem__, text.split()))


def map_texts(
    docs: DataFrame, source: str, columns: dict[str, str], build: Callable[[], Callable[[list], list[pa.Array]]]
) -> DataFrame:
    """`map_arrow` for functions that take a list of bytes."""

    def listed() -> Callable[[pa.Array], list[pa.Array]]:
        work = build()
        return lambda column: work(column.to_pylist())

    return map_arrow(docs, source, columns, listed)


def token_starts(text: bytes, ids: bytes, lengths: np.ndarray) -> np.ndarray:
    """Character at which each token starts.  A token that starts inside a
    character, whose bytes are split over tokens, counts from that character."""
    ends = np.cumsum(lengths[np.frombuffer(ids, "<u4")])
    starts = np.concatenate([ends[:1] * 0, ends[:-1]]).astype(np.int64)
    first_bytes = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return (np.cumsum(first_bytes)[starts] - 1).astype(np.int32) if len(starts) else starts.astype(np.int32)


def encode_bytes(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", offsets: bool = False
) -> DataFrame:
    """Byte-level BPE ids of every whole text.

    One row per input row: ``doc_id`` and ``ids`` (packed), with ``offsets``
    also ``starts``, the character at which each token starts.  A null or
    empty text has no ids.  Special tokens in a text are ordinary text.
    """
    ranks = read_ranks(ranks_path)
    encoder = shared_encoder(docs.sparkSession, byte_level_encoder, ranks, merges_of(ranks))
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)

    def build() -> Callable[[list], list[pa.Array]]:
        encode = encoder()

        def work(texts: list) -> list[pa.Array]:
            ids = [encode(text) for text in texts]
            found = [pa.array(ids, pa.binary())]
            if offsets:
                starts = [token_starts(t, i, lengths) for t, i in zip(texts, ids, strict=True)]
                found.append(pa.array(starts, pa.list_(pa.int32())))
            return found

        return work

    rows = id_and_text(docs, id_col, text_col).select("doc_id", F.encode("text", "UTF-8").alias("utf8"))
    return map_texts(rows, "utf8", {"ids": "binary"} | ({"starts": "array<int>"} if offsets else {}), build)


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace packed ``ids`` by ``decoded``, the UTF-8 bytes they stand for.  Bytes are
    joined before anything reads them as characters, so characters split over
    tokens come back whole."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def build() -> Callable[[list], list[pa.Array]]:
        tokens = {rank: token for token, rank in ranks.value.items()}

        def work(packed: list) -> list[pa.Array]:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in packed]
            return [pa.array(texts, pa.binary())]

        return work

    return map_texts(encoded, "ids", {"decoded": "binary"}, build)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
