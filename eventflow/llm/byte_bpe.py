"""Byte-level BPE through a sentencepiece model built from a rank file.

A rank file lists tokens as bytes with their merge ranks.  Every byte is
written as one printable character, each token becomes a sentencepiece piece
whose score is its negative rank, and the model is serialised directly; no
training takes place.  With identity normalisation sentencepiece then merges
the best-ranked neighbours first, leftmost on ties, which is byte-level BPE.
Pre-tokens are encoded one by one; decoding maps pieces back to bytes.
"""

from __future__ import annotations

import base64
import struct
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from .texts import text_function

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(rank_file: bytes) -> list[bytes]:
    """The tokens of a rank file, by rank; ranks must run from 0 without gaps."""
    ranks = {int(rank): base64.b64decode(token)
             for token, rank in map(bytes.split, rank_file.splitlines()) if rank}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: length-delimited, varint or 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks.

    The unknown piece that the format requires follows the last token; no text
    produces it, because every single byte is a token.
    """
    character = byte_characters()
    pieces = [_field(1, _field(1, "".join(character[b] for b in t).encode()) + _field(2, -float(r)))
              for r, t in enumerate(tokens)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    # trainer: BPE, vocabulary size, unknown id, no begin, end and padding pieces
    absent = (1 << 64) - 1
    trainer = (_field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
               + b"".join(_field(n, absent) for n in (41, 42, 43)))
    # normaliser: identity, no added prefix, white space kept as it is
    normaliser = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normaliser)


class _PieceIds(dict):
    """Ids of a pre-token, found when first asked for."""

    def __init__(self, processor, whole: dict[bytes, int], most: int):
        super().__init__()
        self.processor, self.whole, self.most = processor, whole, most
        self.character = byte_characters()

    def __missing__(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode()
        if raw in self.whole:  # also tokens that no chain of merges builds
            ids = (self.whole[raw],)
        else:
            ids = tuple(self.processor.encode("".join(map(self.character.__getitem__, raw))))
        if len(self) >= self.most:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids


def byte_bpe_encode(spark: SparkSession, text: str | Column, rank_file: str,
                    pattern: str = SPLIT_PATTERN, remembered: int = 300_000) -> Column:
    """The BPE ids of a text column as ``array<int>``; null and empty texts give an empty array.

    Texts of any length are encoded whole.  Strings that name special tokens
    are ordinary text.
    """
    with open(rank_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def prepare():
        import regex
        from sentencepiece import SentencePieceProcessor

        tokens = read_ranks(shared.value)
        processor = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        pieces = _PieceIds(processor, {t: r for r, t in enumerate(tokens)}, remembered)
        split = regex.compile(pattern).findall

        def encode(texts: list[str]) -> pa.Array:
            ids = [np.fromiter(chain.from_iterable(map(pieces.__getitem__, split(t))), np.int32)
                   for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends),
                                            pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

        return encode

    return text_function("array<int>", prepare)(text)


def byte_bpe_decode(spark: SparkSession, ids: str | Column, rank_file: str) -> Column:
    """The bytes that ids stand for, as ``binary``: pieces joined and mapped back to bytes.

    Null gives no bytes; an id outside the vocabulary fails.
    """
    with open(rank_file, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def prepare():
        from sentencepiece import SentencePieceProcessor

        tokens = read_ranks(shared.value)
        processor = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        byte = {c: b for b, c in enumerate(byte_characters())}
        table = [bytes(map(byte.__getitem__, processor.id_to_piece(i)))
                 for i in range(len(tokens))]
        return lambda rows: pa.array([b"".join(map(table.__getitem__, r)) for r in rows],
                                     type=pa.binary())

    return text_function("binary", prepare)(ids)
