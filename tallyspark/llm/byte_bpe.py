"""Byte-level BPE: encode texts to token ids with a public rank file, and decode ids to bytes.

Each piece of the split pattern is merged on its own.  A segment tree over
the piece's byte positions holds, for every live position, the rank of the
pair that starts there; its root is the leftmost pair of lowest rank.  A merge
changes three positions, each in logarithmic time, so that a piece of n bytes
costs O(n log n), however long it is.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.llm.tables import read_table

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: A worker remembers the ids of up to twice so many recent pieces, none longer than the second number.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 200_000, 64
_NONE = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a rank file with a base64 token and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one set of ranks; ranks double as token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.recent: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        n, ranks = len(piece), self.ranks
        width = 1 << (n - 1).bit_length()
        following, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [_NONE] * (2 * width)
        for start in range(n - 1):
            rank = ranks.get(piece[start : start + 2])
            if rank is not None:
                tree[width + start] = rank << 32 | start
        for at in range(width - 1, 0, -1):
            left, right = tree[2 * at], tree[2 * at + 1]
            tree[at] = left if left < right else right
        while tree[1] != _NONE:
            start = tree[1] & 0xFFFFFFFF
            gone = following[start]
            following[start] = after = following[gone]
            changed = [gone, start]
            if after < n:
                before[after] = start
            if start:
                changed.append(before[start])
            for position in changed:
                value, middle = _NONE, following[position]
                if middle < n and position != gone:
                    rank = ranks.get(piece[position : following[middle]])
                    if rank is not None:
                        value = rank << 32 | position
                at = width + position
                while tree[at] != value:
                    tree[at] = value
                    if at == 1:
                        break
                    other = tree[at ^ 1]
                    if other < value:
                        value = other
                    at >>= 1
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : following[at]]])
            at = following[at]
        return tuple(ids)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        recent, ids = self.recent, []
        for piece in self.split.findall(text):
            found = recent.get(piece)
            if found is None:
                found = self.earlier.get(piece) or self.merge(piece.encode())
                if len(piece) <= REMEMBERED_LENGTH:
                    if len(recent) >= REMEMBERED_PIECES:
                        self.earlier, self.recent = recent, {}
                        recent = self.recent
                    recent[piece] = found
            ids += found
        return np.array(ids, dtype="<u4")

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _rank_path(rank_file: str | None) -> str:
    return rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """All columns of `documents` and `token_ids`, the ids of each whole text.

    rank_file defaults to byte_bpe_multi_50k.tiktoken in the folder
    TOKENIZER_DIR; the driver reads it and sends it to the executors.  A null
    or empty text has no ids.  Rows are never dropped or merged.  A column of
    the input that is already called token_ids is replaced.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(_rank_path(rank_file)))
    kept = documents.drop("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            ids = [bpe.encode(t.as_py() or "").astype("int32") for t in batch.column("text")]
            yield batch.append_column("token_ids", pa.array(ids, pa.list_(pa.int32())))

    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return kept.mapInArrow(run, schema)


def round_trip_digests(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document: its token count, the digest of its ids, and that of the bytes they decode to.

    Ids are digested as little-endian unsigned 32-bit integers.  A null text
    counts as empty.  decoded_sha256 equals the digest of the text's own UTF-8
    bytes if nothing was lost.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(_rank_path(rank_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                encoded.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids.tolist())).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(run, columns)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"))
