"""Removal of passages that repeat word for word across documents.

The suffixes of all documents form one tree, cut at the depth of a passage:
each node at that depth is one run of 50 words.  Suffixes are first split by a
short prefix that every run holds, the smallest of its eight-word hashes; a
prefix that occurs in one document only cannot lead to a repeat and is left.
The suffixes of the other prefixes are extended to full depth, and a node that
several documents share gives the repeat.  Nodes are identified by hashes, so
a subtree is a grouping that Spark splits and combines, however often a
passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.tables import join_measured, read_table
from tallyspark.llm.words import window_hashes, word_hashes
from tallyspark.session import materialize

PASSAGE_WORDS, PREFIX_WORDS = 50, 8
_WORD = regex.compile(r"[^\x20\x09-\x0D]+")


def passages(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """For each run of PASSAGE_WORDS words: its hash, and the prefix it is filed under."""
    words = word_hashes(text) if text else np.zeros(0, dtype=np.uint64)
    runs = window_hashes(words, PASSAGE_WORDS)
    lowest, width, span = window_hashes(words, PREFIX_WORDS), 1, PASSAGE_WORDS - PREFIX_WORDS + 1
    if not len(runs):
        return runs, runs
    while 2 * width <= span:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    rest = span - width
    return runs, np.minimum(lowest[: len(runs)], lowest[rest : rest + len(runs)])


def _prefixes(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(passages(text.as_py())[1]).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "prefixes"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, prefixes array<long>")


def _suffixes(documents: DataFrame, shared: DataFrame) -> DataFrame:
    """doc_id, start and hash of the runs under prefixes that several documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, prefixes in zip(batch.column("doc_id"), batch.column("text"), batch.column("prefixes")):
                runs, filed = passages(text.as_py())
                starts = np.flatnonzero(np.isin(filed, prefixes.values.to_numpy().view(np.uint64)))
                if len(starts):
                    ids = np.full(len(starts), doc_id.as_py())
                    columns = [pa.array(ids), pa.array(starts.astype(np.int32)), pa.array(runs[starts].view(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "run"])

    joined = join_measured(documents.select("doc_id", "text"), shared, "doc_id", "inner", 24 + 8 * F.size("prefixes"))
    return joined.mapInArrow(run, "doc_id long, start int, run long")


def _stretches(starts: str) -> Column:
    """Sorted run starts as stretches of words: where each begins, and where it ends."""
    at = F.col(starts)
    first = F.filter(at, lambda x, i: (i == 0) | (at.getItem(F.greatest(i - 1, F.lit(0))) + PASSAGE_WORDS < x))
    last = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (at.getItem(F.least(i + 1, F.size(at) - 1)) > x + PASSAGE_WORDS))
    return F.struct(first.alias("begins"), F.transform(last, lambda x: x + PASSAGE_WORDS).alias("ends"))


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """doc_id, begins, ends: word numbers of the text that stands in a document with a smaller doc_id.

    A run of 50 words counts as repeated if it also starts in such a document.
    Only documents with repeated text have a row.
    """
    prefixes = materialize(_prefixes(documents), "passage-prefixes").select("doc_id", F.explode("prefixes").alias("prefix"))
    several = prefixes.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = prefixes.join(several.select("prefix"), "prefix").groupBy("doc_id").agg(F.collect_set("prefix").alias("prefixes"))
    suffixes = materialize(_suffixes(documents, materialize(shared, "passage-shared")), "passage-suffixes")
    nodes = suffixes.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    repeats = suffixes.join(nodes, "run").where("doc_id > low")
    starts = repeats.groupBy("doc_id").agg(F.sort_array(F.collect_set("start")).alias("starts"))
    return materialize(starts.select("doc_id", _stretches("starts").alias("s")).select("doc_id", "s.*"), "passage-stretches")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): n_words, n_removed and kept_text.

    kept_text is the words that are not repeated, joined by single spaces.  A
    null text has no words.  Rows with the same doc_id count as copies of one
    document and never repeat each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, begins, ends in zip(*(batch.column(c) for c in ("text", "begins", "ends"))):
                words = _WORD.findall(text.as_py() or "")
                left, at = [], 0
                for begin, end in zip(begins.as_py() or (), ends.as_py() or ()):
                    left += words[at:begin]
                    at = end
                left += words[at:]
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(" ".join(left))
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])

    stretches = repeated_stretches(documents)
    joined = join_measured(documents.select("doc_id", "text"), stretches, "doc_id", "left", 40 + 8 * F.size("begins"))
    schema = T.StructType([documents.schema["doc_id"], *T.StructType.fromDDL("n_words long, n_removed long, kept_text string").fields])
    return joined.mapInArrow(run, schema)


def document_remainders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
