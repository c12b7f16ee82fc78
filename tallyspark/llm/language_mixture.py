"""Language identification by mixture inference.

A document is seen as byte trigrams drawn from a mixture of languages.
Expectation-maximisation estimates the proportion of each language; a further
language joins the document's set only if it raises the likelihood by more
than a penalty that grows with the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.llm.tables import read_table

#: Expected number of labelled documents that the trigram counts come from.
TRAINING_DOCUMENTS = 20_000
#: Trigrams are hashed to so many classes.
CLASSES = 1 << 16
EM_STEPS, EM_TOLERANCE = 20, 1e-3
#: Log-likelihood that one more language must gain, times the logarithm of the number of trigrams.
PENALTY = 3.0
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_NOT_LETTERS = np.ones(256, dtype=bool)
_NOT_LETTERS[list(range(97, 123)) + list(range(128, 256))] = False
#: Texts are counted in pieces of so many characters.
PIECE = 1 << 20


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Trigram classes found in the whole text, and how often; runs of non-letters count as one space."""
    counts = np.zeros(CLASSES, dtype=np.int64)
    for at in range(0, len(text), PIECE):
        data = np.frombuffer(f" {text[at : at + PIECE].lower()} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)
        data = np.where(_NOT_LETTERS[data], np.uint8(32), data)
        blank = data == 32
        data = data[~(blank & np.concatenate(([False], blank[:-1])))].astype(np.uint32)
        codes = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
        classes = (codes * np.uint32(2654435761)) >> np.uint32(16)
        counts += np.bincount(classes, minlength=CLASSES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def train(documents: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities of every trigram class, from documents with text and lang.

    About `training_documents` documents, chosen by a hash of the text, are
    counted on the executors; the driver gets one sum per language and class.
    """
    labelled = documents.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, training_documents / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                classes, counts = trigram_counts(text.as_py())
                sums.setdefault(lang.as_py(), np.zeros(CLASSES, dtype=np.int64))[classes] += counts
        for lang, total in sums.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found)), pa.array(found), pa.array(total[found])], ["lang", "class", "n"]
            )

    rows = chosen.mapInArrow(count, "lang string, class long, n long").groupBy("lang", "class").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in rows})
    counts = np.full((CLASSES, max(len(languages), 1)), 0.05)
    for lang, k, n in rows:
        counts[k, languages.index(lang)] += n
    return languages, np.log(counts / counts.sum(axis=0))


def _proportions(likely: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture weights of the columns of `likely`, and the log-likelihood."""
    weights = np.full(likely.shape[1], 1 / likely.shape[1])
    for _ in range(EM_STEPS if likely.shape[1] > 1 else 0):
        joint = likely * weights
        new = counts @ (joint / joint.sum(axis=1, keepdims=True)) / counts.sum()
        moved = np.abs(new - weights).max()
        weights = new
        if moved < EM_TOLERANCE:
            break
    return weights, float(counts @ np.log(likely @ weights))


def infer_languages(log_likely: np.ndarray, classes: np.ndarray, counts: np.ndarray) -> dict[int, float]:
    """The languages of a text, by column number, and their proportions."""
    rows = log_likely[classes]
    likely = np.exp(rows - rows.max(axis=1, keepdims=True))  # a factor per trigram changes no comparison
    chosen = [int(np.argmax(counts @ rows))]
    weights, fit = _proportions(likely[:, chosen], counts)
    every, _ = _proportions(likely, counts)
    cost = PENALTY * np.log(1 + counts.sum())
    for candidate in np.argsort(-every, kind="stable").tolist():
        if candidate in chosen:
            continue
        tried = likely[:, [*chosen, candidate]]
        # The fit is concave in the proportions, so its slopes bound what the candidate can gain.
        slopes = (counts / (likely[:, chosen] @ weights)) @ tried
        if slopes.max() - counts.sum() <= cost:
            continue
        more, better = _proportions(tried, counts)
        if better - fit <= cost:
            continue  # a relative of a chosen language can hide one with a smaller share
        chosen, weights, fit = [*chosen, candidate], more, better
    return dict(zip(chosen, weights.tolist()))


def identify_languages(documents: DataFrame, languages: list[str], log_likely: np.ndarray) -> DataFrame:
    """Per row of `documents` (doc_id, text): the main language, its share, and all languages found.

    A text that is null or has no letter is `und` with share 0 and no
    languages; so is every text if no language was learned.
    """
    model = documents.sparkSession.sparkContext.broadcast(log_likely.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value.astype(np.float64)
        for batch in batches:
            main, score, found = [], [], []
            for text in batch.column("text").to_pylist():
                shares = {}
                if languages and text and _LETTER.search(text):
                    shares = infer_languages(table, *trigram_counts(text))
                best = max(shares, key=shares.get, default=None)
                main.append(UNDETERMINED if best is None else languages[best])
                score.append(min(shares.get(best, 0.0), 1.0))
                found.append(sorted(languages[k] for k in shares))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(main, pa.string()), pa.array(score, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    schema = T.StructType(
        [
            documents.schema["doc_id"],
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("languages", T.ArrayType(T.StringType())),
        ]
    )
    return documents.select("doc_id", "text").mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = train(documents.where(~held_out()))
    return identify_languages(documents, *model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
