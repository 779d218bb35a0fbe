"""Byte-level BPE encoding and decoding with a sentencepiece model built from ranks.

The vocabulary is a rank file: one base64 token and its rank a line. Each byte
is mapped to a printable character, every token becomes a piece scored by its
negative rank, and normalisation is off, so sentencepiece merges exactly the pairs
that byte-level BPE merges, in the same order. Texts are cut into pre-tokens by
the split pattern and each is encoded by itself; a pre-token that is a token as a
whole is that token. Decoding maps ids back to their bytes.

A null text counts as empty and has no ids. Repeated rows are encoded one by one, and an
empty table gives an empty result. An id outside the vocabulary fails.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsheets.session import ship_package
from pubsheets.sources.tables import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokens remembered by a task; beyond that it starts afresh.
REMEMBERED = 500_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of rank; ranks must run from 0 without gaps."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in f if line.strip())}
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> str:
    """A printable character for each byte: visible Latin-1 stays, the rest moves past U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    moved = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(moved)) for b in range(256))


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float or bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        import struct

        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the ranks of ``tokens``."""
    chars = byte_characters()
    # Pieces: text 1, score 2, type 3 (1 normal, 2 unknown).
    pieces = [_field(1, "".join(chars[b] for b in t).encode()) + _field(2, float(-rank)) + _field(3, 1)
              for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    # Trainer: BPE is model type 2; the ids of unk, bos, eos and pad, where -1 is none.
    none = (1 << 64) - 1
    trainer = (_field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
               + b"".join(_field(k, none) for k in (41, 42, 43)))
    # Normaliser: identity, no added prefix, spaces neither dropped nor escaped.
    normalizer = _field(1, b"identity") + b"".join(_field(k, 0) for k in (3, 4, 5))
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts and decodes ids with one vocabulary."""

    def __init__(self, tokens: list[bytes], model: bytes | None = None, pattern: str = PATTERN):
        self.tokens = tokens
        self.ids = {t: i for i, t in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.chars = byte_characters()
        self.merge = sentencepiece.SentencePieceProcessor(model_proto=model or sentencepiece_model(tokens)).encode
        self.known: dict[str, list[int]] = {}

    def _piece(self, pre_token: str) -> list[int]:
        raw = pre_token.encode()
        whole = self.ids.get(raw)
        ids = [whole] if whole is not None else self.merge(raw.decode("latin-1").translate(self.chars))
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        self.known[pre_token] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        known, out = self.known, []
        for p in self.split(text):
            out += known.get(p) or self._piece(p)
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


# Types of the columns that this module adds.
RESULT = {
    "token_ids": (pa.list_(pa.int32()), "array<int>"),
    "round_trip": (pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]),
                   "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"),
}


def _with_codec(docs: DataFrame, text_col: str, vocabulary: str, own: str, columns) -> DataFrame:
    """``docs`` with column ``own``, which ``columns(codec, ids)`` gives for each text's ids, in place of an older one."""
    spark = docs.sparkSession
    ship_package(spark)
    tokens = read_ranks(vocabulary)
    shared = spark.sparkContext.broadcast((tokens, sentencepiece_model(tokens)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shared.value)
        for b in batches:
            rows = [columns(codec, codec.encode(t.as_py())) for t in b.column("text")]
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(rows, RESULT[own][0])], names=["row", own])

    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != own])
    shaped = docs.select(rest.alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    schema = T.StructType([shaped.schema["row"], *T.StructType.fromDDL(f"{own} {RESULT[own][1]}")])
    return shaped.mapInArrow(encoded, schema).select("row.*", own)


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, an array of integers; an older column of that name is replaced."""
    return _with_codec(docs, text_col, vocabulary, "token_ids", lambda codec, ids: ids)


def _digests(codec: Codec, ids: list[int]) -> dict:
    return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(codec.decode(ids)).hexdigest()}


def round_trips(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``round_trip``: the number of ids, and digests of the ids and of the bytes decoded from them."""
    return _with_codec(docs, text_col, vocabulary, "round_trip", _digests)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return round_trips(docs, default_vocabulary()).select("doc_id", "round_trip.*")
