"""Encoding whole texts with a ``tokenizers`` file, one white-space chunk at a time.

The tokenizer drops white space and never merges across it, so the ids of a
text are the ids of its chunks in order.  Each chunk is encoded when a task
first meets it, which is several times faster than encoding every text in
full.  Chunks that are one plain word go straight to the tokenizer's merges;
all others take its whole path.  The tokenizer must be of the kind that has
byte-level pieces with word ends, lower case and no white space.
"""

from __future__ import annotations

import re
from array import array
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from .byte_bpe import byte_characters
from .texts import text_function

ID_TYPE = np.dtype("<u4")
# for vocabularies of at most 65,536 entries
SHORT_ID_TYPE = np.dtype("<u2")
# characters on which Python and the tokenizer disagree about white space
_UNSURE = re.compile("[\x1c-\x1f\u180e]")
# a lower-case word of Latin letters, perhaps with ASCII punctuation after it: two pre-tokens at most
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class _ChunkIds(dict):
    """Ids of a chunk as little-endian bytes, encoded when first asked for.

    It remembers up to ``most`` chunks of 64 characters or fewer, some 200
    bytes each, and then starts again.
    """

    def __init__(self, tokenizer, most: int, id_type: np.dtype):
        super().__init__()
        self.tokenizer, self.most, self.merge = tokenizer, most, tokenizer.model.tokenize
        self.id_type, self.code = id_type, id_type.char
        self.characters = {b: c for b, c in enumerate(byte_characters())}

    def __missing__(self, chunk: str) -> bytes:
        if len(chunk) > 64:
            return _to_bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids, self.id_type)
        if len(self) >= self.most:
            self.clear()
        plain = _PLAIN.fullmatch(chunk.lower())
        if not plain:
            ids = _to_bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids, self.id_type)
        elif plain[0] == chunk and not plain[2]:
            letters = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(self.characters)
            ids = array(self.code, [t.id for t in self.merge(letters)]).tobytes()
        else:
            ids = self[plain[1]] + (self._punctuation(plain[2]) if plain[2] else b"")
        self[chunk] = ids
        return ids

    def _punctuation(self, run: str) -> bytes:
        ids = self.get(run)
        if ids is None:
            ids = self[run] = array(self.code, [t.id for t in self.merge(run)]).tobytes()
        return ids


def _to_bytes(ids: list[int], id_type: np.dtype) -> bytes:
    return np.array(ids, dtype=id_type).tobytes()


def text_encoder(tokenizer_json: str, remembered: int = 600_000, id_type: np.dtype = ID_TYPE):
    """A function from a text to its ids as little-endian unsigned bytes, 32 bits an id by default."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    chunks = _ChunkIds(tokenizer, remembered, id_type)

    def encode(text: str) -> bytes:
        if _UNSURE.search(text):
            return _to_bytes(tokenizer.encode(text, add_special_tokens=False).ids, id_type)
        return b"".join(map(chunks.__getitem__, text.split()))

    return encode


def token_ids(spark: SparkSession, text: str | Column, tokenizer_file: str,
              end_id: int | None = None, id_type: np.dtype = ID_TYPE) -> Column:
    """The ids of a text column as one binary value of little-endian unsigned 32-bit ids.

    A null or empty text has no ids.  ``end_id`` is appended to each text.
    With :data:`SHORT_ID_TYPE` an id takes 16 bits; one that needs more fails.
    The tokenizer file is read where this is called and broadcast, so the
    executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    end = b"" if end_id is None else np.array([end_id], dtype=id_type).tobytes()

    def prepare():
        encode = text_encoder(shared.value, id_type=id_type)
        return lambda texts: pa.array([a + b for a, b in zip(map(encode, texts), repeat(end))],
                                      type=pa.binary())

    # so marked, Spark does not run the function again for each filter on the ids
    return text_function("binary", prepare).asNondeterministic()(text)
