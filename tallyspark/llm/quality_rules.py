"""Quality rules: text statistics, and a decision list learned from labelled documents.

Statistics and verdicts are plain column expressions.  The rules come from
sequential covering: each rule grows as a conjunction of thresholds that
separates poor documents from good ones, is pruned on rows held back from its
growth, and takes the documents it covers out of the next rule's training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table

#: Expected number of labelled documents that the rules are learned from.
TRAINING_DOCUMENTS = 20_000
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
#: A rule must be right about this share of the held-back documents it covers, and cover so many.
MIN_PRECISION, MIN_COVERED = 0.9, 5
MAX_RULES, MAX_CONDITIONS, MAX_THRESHOLDS = 12, 4, 48
WINDOW = 5

_SPACE = " \t\n\x0b\f\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÚÛÜ"


def _count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def with_statistics(documents: DataFrame) -> DataFrame:
    """The columns `row` (the input row), `doc_id`, and the statistics of its whole text.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are counts;
    the other columns are the features of the rules.  A null text counts as
    empty, with zeros throughout.
    """
    text = F.coalesce(F.col("row.text"), F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, _SPACE, "") != "")
    base = documents.select(F.struct("*").alias("row"), "doc_id").select(
        "row",
        "doc_id",
        F.transform(words, lambda w: F.xxhash64(w)).alias("words"),
        lines.alias("lines"),
        (F.char_length(text) - _count_of(text, _SPACE)).cast("long").alias("word_chars"),
        _count_of(text, "#*$%&|<>").alias("n_symbols"),
        _count_of(text, _CAPITALS).alias("n_capitals"),
        _count_of(text, "!").alias("n_exclamations"),
        _count_of(text, "0123456789").alias("n_digits"),
    )
    word = F.col("words")
    windows = F.when(
        F.size(word) >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size(word) - WINDOW), lambda i: F.xxhash64(*[word.getItem(i + k) for k in range(WINDOW)])
        ),
    )
    windowed = base.withColumn("windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    # most texts repeat no window; only the others are sorted to find where the repeated ones stand
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.withColumn(
        "ordered", F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))
    )
    entry, last = F.col("ordered"), F.size("ordered") - 1
    again = F.filter(
        entry,
        lambda x, i: ((i > 0) & (entry.getItem(F.greatest(i - 1, F.lit(0))).getField("h") == x.getField("h")))
        | ((i < last) & (entry.getItem(F.least(i + 1, last)).getField("h") == x.getField("h"))),
    )
    starts = F.sort_array(F.transform(again, lambda x: x.getField("at")))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda done, at: F.struct(
            (done.getField("total") + at + WINDOW - F.greatest(at, done.getField("end"))).alias("total"),
            (at + WINDOW).alias("end"),
        ),
        lambda done: done.getField("total"),
    )
    n_lines, n_words = F.size("lines"), F.size("words")
    counted = ordered.select(
        "row",
        "doc_id",
        n_words.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        n_lines.alias("n_lines"),
        "n_capitals",
        "n_exclamations",
        "n_digits",
    )
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    per_char = F.greatest(F.col("word_chars"), F.lit(1))
    # Spark would move a later filter below these columns and repeat their work for every word;
    # it moves none past a column that depends on the row's number, as this zero does for Spark
    zero = F.when(F.monotonically_increasing_id() < 0, F.lit(1)).otherwise(F.lit(0))
    return counted.select(
        "row",
        "doc_id",
        (F.col("n_words") + zero).alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("word_chars") / per_word).alias("word_length"),
        (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        (F.col("n_exclamations") / per_word).alias("exclamations_per_word"),
        (F.col("n_capitals") / per_char).alias("capital_share"),
        (F.col("n_digits") / per_char).alias("digit_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))).alias("dup_line_share"),
        (F.col("n_repeat_words") / per_word).alias("repeat_share"),
    )


FEATURES = [
    "word_length",
    "symbols_per_word",
    "exclamations_per_word",
    "capital_share",
    "digit_share",
    "dup_line_share",
    "repeat_share",
]


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, FEATURES.index(self.feature)]
        return column >= self.threshold if self.at_least else column <= self.threshold

    def column(self) -> Column:
        return F.col(self.feature) >= self.threshold if self.at_least else F.col(self.feature) <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, values: np.ndarray) -> np.ndarray:
    inside = np.ones(len(values), dtype=bool)
    for condition in rule:
        inside &= condition.holds(values)
    return inside


def _grow(values: np.ndarray, poor: np.ndarray) -> Rule:
    """Add the threshold with the highest information gain until only poor documents are covered."""
    rule: list[Condition] = []
    inside = np.ones(len(values), dtype=bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~poor).any():
        share = np.log2((inside & poor).sum() / inside.sum())
        best, best_gain = None, 1e-9
        for k, feature in enumerate(FEATURES):
            seen = np.unique(values[inside, k])
            middles = (seen[1:] + seen[:-1]) / 2
            if len(middles) > MAX_THRESHOLDS:
                middles = middles[np.linspace(0, len(middles) - 1, MAX_THRESHOLDS).astype(int)]
            for threshold in middles:
                for at_least in (True, False):
                    condition = Condition(feature, at_least, float(threshold))
                    narrowed = inside & condition.holds(values)
                    hits = (narrowed & poor).sum()
                    if hits and (gain := hits * (np.log2(hits / narrowed.sum()) - share)) > best_gain:
                        best, best_gain = condition, gain
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return tuple(rule)


def _prune(rule: Rule, values: np.ndarray, poor: np.ndarray) -> Rule:
    """The shortest beginning of the rule that does best on the held-back documents."""

    def worth(part: Rule) -> float:
        inside = _covered(part, values)
        return ((inside & poor).sum() - (inside & ~poor).sum()) / max(inside.sum(), 1)

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())


def learn_rules(values: np.ndarray, poor: np.ndarray, seed: int = 7) -> list[Rule]:
    """Ordered rules, each a conjunction of thresholds on FEATURES that marks a poor document.

    Needs both kinds of documents; otherwise there are no rules.
    """
    rules: list[Rule] = []
    turn = np.random.default_rng(seed).random(len(values)) < 2 / 3
    left = np.ones(len(values), dtype=bool)
    while len(rules) < MAX_RULES:
        growing, held = left & turn, left & ~turn
        if not (growing & poor).any() or not (growing & ~poor).any():
            break
        rule = _prune(_grow(values[growing], poor[growing]), values[held], poor[held])
        inside = _covered(rule, values)
        hits = inside & held
        if not rule or hits.sum() < MIN_COVERED or (hits & poor).sum() < MIN_PRECISION * hits.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> list[Rule]:
    """Learn rules from documents with a quality label (0 poor, 1 good).

    About `training_documents` labelled documents, chosen by a hash of their
    id, are measured on the executors; only their features reach the driver.
    Documents that fail the fixed limits anyway are left out.
    """
    labelled = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, training_documents / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    measured = with_statistics(documents.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    measured = measured.drop("row").where(~fails_limits())
    rows = measured.join(F.broadcast(chosen), "doc_id").select(*FEATURES, "quality", "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], *r[:-1]))
    values = np.array([r[: len(FEATURES)] for r in rows], dtype=float).reshape(-1, len(FEATURES))
    return learn_rules(values, np.array([r["quality"] == 0 for r in rows], dtype=bool))


def fails_limits() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def judge(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed, rule (the number of the first rule that rejects, from 1) and kept."""
    first = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        first = F.when(holds, F.lit(number)).otherwise(first)
    return measured.withColumns({"base_failed": fails_limits(), "rule": first}).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed limits and every learned rule, with all their columns.

    Repeated rows are judged alike, each on its own; null and empty texts fail.
    """
    return judge(with_statistics(documents), fit_rules(documents, labels)).where("kept").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    documents = read_table(spark, tables_dir, "documents")
    rules = fit_rules(documents, read_table(spark, tables_dir, "labels"))
    return judge(with_statistics(documents.select("doc_id", "text")), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )
