"""Phrase mining against counts made word by word."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import phrases

COLUMNS = "doc_id long, text string, lang string, n long, score int"


def made_texts(seed, n=260):
    """Texts from a small vocabulary with some fixed expressions, made for these tests."""
    rng = random.Random(seed)
    words = ["a", "b", "c", "Dé", "e'", "f-g", " h", "i|", "J", "k"]
    rows = [(1, None, "x", 1, 1), (2, "", "x", 1, 1), (3, " \t\n.,", None, 1, 1), (4, "san francisco", None, 1, 1)]
    for i in range(n):
        text = ""
        for _ in range(rng.randint(0, 40)):
            text += rng.choice(["San Francisco", "new york city", rng.choice(words), rng.choice(words)])
            text += rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "! "])
        rows.append((10 + i, text, rng.choice(["x", "x", "y", None, "und"]), 1, 1))
    return [*rows, rows[9], rows[9]]


def counted(rows, longest):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            for k in range(1, longest + 1):
                counts.update((lang or "und", " ".join(found[i : i + k])) for i in range(len(found) - k + 1))
    return counts, totals


def expected_phrases(rows):
    counts, totals = counted(rows, 3)
    candidates = {k: a for k, a in counts.items() if " " in k[1] and a >= 10}
    found = {}
    for (lang, phrase), a in candidates.items():
        around = [b for (other, text), b in candidates.items() if other == lang and text != phrase and f" {phrase} " in f" {text} "]
        if any(100 * b >= 50 * a for b in around):
            continue
        words, cuts = phrase.split(" "), []
        for k in range(1, len(words)):
            l, r = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, phrase.encode(), l, r))
    return [
        (lang, rank, text.decode(), -a, l, r, totals[lang], -score)
        for lang, best in found.items()
        for rank, (score, a, text, l, r) in enumerate(sorted(best), 1)
    ]


def test_shard_index_counts_phrases_on_both_sides():
    ids = np.array([0, *np.random.default_rng(5).integers(0, 6, 400), 0])
    index = phrases.ShardIndex(ids, 4)
    for sides in ([True, True, True], [False, False, False], [True, False, True], [False, True, True]):
        found = index.single_words()
        for length, left in enumerate([None, *sides], 1):
            found = index.extend(found, left) if left is not None else found
            runs = Counter(tuple(ids[i : i + length]) for i in range(len(ids) - length + 1) if all(ids[i : i + length]))
            assert {tuple(w): c for w, c in zip(found.words, found.count)} == runs
            assert len(found.count) == len(runs)


@pytest.mark.parametrize("seed", [1, 2])
def test_collocations_equal_brute_force(spark, monkeypatch, seed):
    rows = made_texts(seed)
    documents = spark.createDataFrame(rows, COLUMNS).repartition(3)
    found = phrases.collocations(documents)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = expected_phrases(rows)
    assert len(expected) > 20
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_longer_phrases_and_small_shards_keep_their_counts(spark):
    rows = made_texts(3, n=120)
    counts, totals = counted(rows, 4)
    found, n = phrases.frequent_phrases(spark.createDataFrame(rows, COLUMNS), longest=4, least=5)
    assert {(r.lang, r.phrase): r["count"] for r in found.collect()} == {k: v for k, v in counts.items() if v >= 5}
    assert dict(map(tuple, n.collect())) == {k: v for k, v in totals.items() if v}


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 8)
    assert list(phrases._cut("ab cd, ef gh ij kl; m")) == [b"ab cd. ef gh ij kl", b" m"]


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], COLUMNS)).count() == 0
