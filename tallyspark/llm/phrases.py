"""Phrase mining: word sequences whose parts occur together far more often than apart.

Texts are gathered into shards of bounded size.  A shard is indexed by the
Burrows-Wheeler transforms of its word ids, read forwards and backwards, in
which every phrase is an interval of rows; a phrase grows by a word on either
side with a look-up in one of them.  Shards report how often each phrase
occurs, and Spark adds the counts up.  A phrase can only be frequent if its
parts are, so longer ones are counted where a filter of the frequent parts lets
them through.  The filter has a fixed size and never misses a frequent part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.tables import filter_bits, passes_filter, read_table
from tallyspark.llm.words import mix
from tallyspark.session import materialize

MAX_WORDS, MIN_COUNT, BEST = 3, 10, 2000
#: A phrase goes if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 50
#: Words and piece ends that a shard may hold before it is indexed.
SHARD_WORDS = 1 << 20

#: A-Z lower-cased, and every character that ends a piece made a full stop.
_PLAIN = bytes(46 if b in b".,;:!?\x0a\x0b\x0c\x0d" else b + 32 if 65 <= b <= 90 else b for b in range(256))


# The index of one shard


def context_transform(ids: np.ndarray, context: int) -> np.ndarray:
    """The id before each position, positions sorted by the `context` ids from there on; the end meets the beginning."""
    n = len(ids)
    order = np.arange(n)
    for ahead in range(context - 1, -1, -1):
        order = order[np.sort(ids[(order + ahead) % n] * n + np.arange(n)) % n]
    return ids[order - 1]


class HalfIndex:
    """One reading direction: the transform, and the row that each row's id leads to."""

    def __init__(self, ids: np.ndarray, context: int):
        self.before = context_transform(ids, context)
        n = len(ids)
        self.leads_to = np.empty(n, dtype=np.int64)
        self.leads_to[np.sort(self.before * n + np.arange(n)) % n] = np.arange(n)


@dataclass
class Phrases:
    """Phrases of one length: their word ids, their first row in both directions, and how often they occur."""

    words: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    count: np.ndarray

    def pick(self, wanted: np.ndarray) -> Phrases:
        return Phrases(self.words[wanted], self.forward[wanted], self.backward[wanted], self.count[wanted])


class ShardIndex:
    """Finds the phrases of up to `longest` words in a sequence of ids; 0 stands between pieces and at the end."""

    def __init__(self, ids: np.ndarray, longest: int):
        self.ids = ids.astype(np.int64)
        self.forward, self.backward = (HalfIndex(x, max(longest - 1, 1)) for x in (self.ids, self.ids[::-1]))

    def single_words(self) -> Phrases:
        count = np.bincount(self.ids)
        first = np.cumsum(count) - count
        words = np.flatnonzero(count)
        words = words[words > 0]
        return Phrases(words[:, None], first[words], first[words], count[words])

    def extend(self, phrases: Phrases, left: bool) -> Phrases:
        """Every phrase with each word that stands before it (left) or behind it."""
        half, here, there = (self.forward, phrases.forward, phrases.backward) if left else (self.backward, phrases.backward, phrases.forward)
        total = int(phrases.count.sum())
        begin = np.cumsum(phrases.count) - phrases.count
        node = np.repeat(np.arange(len(phrases.count)), phrases.count)
        rows = np.arange(total) + (here - begin)[node]
        word, size = half.before[rows], max(total, 1)
        span = int(word.max(initial=0)) + 1
        if len(phrases.count) * span < (1 << 62) // size:
            order = np.sort((node * span + word) * size + np.arange(total)) % size
        else:
            order = np.lexsort((word, node))
        node, word = node[order], word[order]
        new = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (word[1:] != word[:-1]))[:total])
        count = np.diff(np.append(new, total))
        node, word, at = node[new], word[new], half.leads_to[rows[order[new]]]
        other = there[node] + new - begin[node]  # words that sort before this one take the rows before it
        sides = (word[:, None], phrases.words[node]) if left else (phrases.words[node], word[:, None])
        grown = Phrases(np.concatenate(sides, axis=1), *((at, other) if left else (other, at)), count)
        return grown.pick(word > 0)


# Shards of texts


def _cut(text: str) -> Iterator[bytes]:
    """The plain text; very long ones in parts that end where a piece ends."""
    plain, at = text.encode("utf-8", "surrogatepass").translate(_PLAIN), 0
    while (end := plain.find(b".", at + SHARD_WORDS)) >= 0:
        yield plain[at:end]
        at = end + 1
    yield plain[at:]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Per shard: its language, its distinct words and the sequence of their numbers from 1, with 0 between pieces."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}

    def close(lang: str) -> tuple[str, pa.Array, np.ndarray]:
        coded = pa.array(b" . ".join([b".", *held.pop(lang), b"."]).replace(b".", b" . ").split(), pa.binary()).dictionary_encode()
        del sizes[lang]
        return lang, coded.dictionary[1:], coded.indices.to_numpy()  # the full stop comes first and has number 0

    for batch in batches:
        for lang, text in zip(batch.column("lang"), batch.column("text")):
            lang = lang.as_py()
            for part in _cut(text.as_py() or ""):
                held.setdefault(lang, []).append(part)
                sizes[lang] = sizes.get(lang, 0) + part.count(b" ") + part.count(b"\t") + 2 * part.count(b".") + 2
                if sum(sizes.values()) >= SHARD_WORDS:
                    yield close(max(sizes, key=sizes.get))
    for lang in list(held):
        yield close(lang)


def _text_keys(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang.encode("utf-8", "surrogatepass"))
    return np.array([xxhash.xxh3_64_intdigest(word, seed) for word in words.to_pylist()], dtype=np.uint64)


def _phrase_keys(keys: np.ndarray) -> np.ndarray:
    """Keys of phrases, from those of their words, one phrase a row."""
    found = np.zeros(len(keys), dtype=np.uint64)
    for column in keys.T:
        found = mix(found * np.uint64(3) + column)
    return found


def _count_phrases(texts: DataFrame, lengths: range, passes: Callable[[np.ndarray], np.ndarray] | None) -> DataFrame:
    """lang, words, phrase, count of the phrases of these lengths that are frequent over all shards.

    `passes` says of phrases, given by the keys of their words, which may be frequent.
    """
    longest = max(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, ids in _shards(batches):
            index = ShardIndex(ids, longest)
            found = index.single_words()
            keys = np.append(np.uint64(0), _text_keys(lang, words)) if passes else None
            for length in range(1, longest + 1):
                if length > 1:
                    if passes and length > 2:  # every part but the one just added to was frequent where the phrase is
                        found = found.pick(passes(keys[found.words]))
                    found = index.extend(found, left=length % 2 == 1)
                    if passes and length > 2:
                        rest = found.words[:, :-1] if length % 2 == 1 else found.words[:, 1:]
                        found = found.pick(passes(keys[rest]))
                if length in lengths:
                    parts = [words.take(pa.array(column - 1)) for column in found.words.T]
                    text = pc.binary_join_element_wise(*parts, b" ") if length > 1 else parts[0]
                    n = len(text)
                    columns = [pa.array([lang] * n, pa.string()), pa.array(np.full(n, length, dtype=np.int32)), text.cast(pa.string()), pa.array(found.count)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "count"])

    parts = texts.mapInArrow(run, "lang string, words int, phrase string, count long")
    return parts.groupBy("lang", "words", "phrase").agg(F.sum("count").alias("count"))


def _keys_of(phrases: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(batch.column("lang"), batch.column("phrase")):
                words = pa.array(phrase.as_py().encode("utf-8", "surrogatepass").split(b" "), pa.binary())
                found.append(_phrase_keys(_text_keys(lang.as_py(), words)[None, :])[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, dtype=np.uint64).view(np.int64))], ["key"])

    return phrases.mapInArrow(run, "key long")


def frequent_phrases(documents: DataFrame, longest: int = MAX_WORDS, least: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """lang, words, phrase, count of all phrases of up to `longest` words with `least` occurrences; and n words per lang.

    Phrases end at the end of a text and at `.,;:!?` and line breaks; A-Z are
    lower-cased.  A null text is empty and a null lang is `und`.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    short = _count_phrases(texts, range(1, min(longest, 2) + 1), None).where((F.col("words") == 1) | (F.col("count") >= least))
    short = materialize(short, "phrases-short")
    totals = short.where("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = short.where(F.col("count") >= least)
    for length in range(3, longest + 1):
        bits = filter_bits(_keys_of(frequent.where(F.col("words") == length - 1)))
        shared = documents.sparkSession.sparkContext.broadcast(bits)

        def passes(keys: np.ndarray, shared=shared, wanted=length - 1) -> np.ndarray:
            if keys.shape[1] != wanted:
                return np.ones(len(keys), dtype=bool)
            return passes_filter(shared.value, _phrase_keys(keys))

        longer = _count_phrases(texts, range(length, length + 1), passes).where(F.col("count") >= least)
        frequent = frequent.unionByName(materialize(longer, "phrases-long"))
    return frequent, totals


# Scores


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("split", F.lit(first), F.lit(size)), " ")


def score_phrases(frequent: DataFrame) -> DataFrame:
    """lang, phrase, a, l, r and score of phrases of two words and more, without those that a longer one covers.

    a, l and r count the phrase and the two parts of its weakest cut, the one
    with the lowest floor(1000000 * a * a / (l * r)).
    """
    several = frequent.where("words > 1").withColumn("split", F.split("phrase", " "))
    counts = frequent.select("lang", "phrase", "count")
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", F.col("count").alias("a"), "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("words")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    cuts = cuts.withColumn("top", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("bottom", l * r).withColumn("score", F.expr("top div bottom"))
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # a longer phrase around this one is at most as frequent as this one with one word more on one side
    extended = several.where("words > 2").select("lang", "count", F.explode(F.array(_part(1, F.col("words") - 1), _part(2, F.col("words") - 1))).alias("phrase"))
    extended = extended.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    covered = 100 * F.coalesce("longer", F.lit(0)) >= COVERED_PERCENT * F.col("a")
    return weakest.join(extended, ["lang", "phrase"], "left").where(~covered).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(documents: DataFrame, best: int = BEST) -> DataFrame:
    """The best phrases of every language, by score, then frequency, then text: lang, rank, phrase, a, l, r, n, score."""
    frequent, totals = frequent_phrases(documents)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(frequent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of the documents in every language."""
    return collocations(read_table(spark, tables_dir, "documents"))
