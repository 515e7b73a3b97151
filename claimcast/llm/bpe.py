"""Byte-level BPE token ids of whole texts, and back.

A text is halved down to small pieces that are encoded one by one.  Two encoded
neighbours are joined by re-encoding a window around the seam that grows outwards
until both its edges are places where a token boundary is certain: a visible ASCII
character before, a space behind.  No match of the split pattern holds a space after
another character, and a match from such a place on depends only on what follows, so
tokens outside the window stay as they are.  Joining is associative, and the result
is that of encoding the text in one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.session import ship_package
from claimcast.sources.tables import read_table

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF = 8192
VISIBLE = frozenset(range(0x21, 0x7F))


@cache
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


class Tokenizer:
    """Encodes and decodes single texts by the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes, leaf: int = LEAF) -> None:
        self.encoding = _encoding(ranks)
        self.leaf = leaf

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4")
        middle = len(text) // 2
        return self._join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _certain(self, ids: np.ndarray, place: int) -> bool:
        """Whether the text surely splits before token ``place``."""
        token = self.encoding.decode_single_token_bytes
        return token(int(ids[place]))[0] == 0x20 and token(int(ids[place - 1]))[-1] in VISIBLE

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start, end = len(left) - 1, 1
        while start > 0 and not self._certain(left, start):
            start -= 1
        while end < len(right) and not self._certain(right, end):
            end += 1
        window = self.decode(np.concatenate([left[start:], right[:end]])).decode("utf-8")
        seam = self.encoding.encode_to_numpy(window, disallowed_special=()).astype("<u4")
        return np.concatenate([left[:start], seam, right[end:]])


def _ranks(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks_path: str | None = None, leaf: int = LEAF) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens``, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers back to back, the form in
    which token shards are kept.  ``ranks_path`` names the vocabulary, by default the
    multilingual one in the folder TOKENIZER_DIR; its content travels to the tasks.

    Special tokens in a text are ordinary text.  A null text counts as empty and has
    no tokens; bytes that are not UTF-8 are read as U+FFFD.  Null ids and repeated
    rows are kept as they are.  Further columns are ignored.
    """
    ship_package(docs.sparkSession)
    ranks = docs.sparkSession.sparkContext.broadcast(_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value, leaf)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                ids = [tokenizer.encode((t.as_py() or b"").decode("utf-8", "replace")) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())],
                    names=["doc_id", "n_tokens", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def decode_ids(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with their bytes in column ``decoded``; null ids give none."""
    ship_package(tokens.sparkSession)
    ranks = tokens.sparkSession.sparkContext.broadcast(_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                texts = [tokenizer.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in part.column(2)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=[*part.schema.names, "decoded"])

    return tokens.select("doc_id", "n_tokens", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return decode_ids(encode_texts(read_table(spark, data_dir, "documents"))).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
