"""Search for short license notices, word for word and with small errors.

A text is reduced to lower-case words joined by single spaces.  A notice that
may hold k errors is cut into k + 1 seeds, one of which any occurrence holds
unchanged; one automaton finds the seeds of all notices in a single pass, and
only around them does bounded-error matching look for the notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyspark.llm.tables import read_table

#: Notices that count as base places when their words stand consecutively.
BASE_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further short notices that are looked for, with their labels.
MORE_NOTICES = {
    "released under the mit license": "mit",
    "licensed under the apache license version 2": "apache-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: One error is allowed for so many characters of a notice, and no more than MAX_ERRORS.
CHARACTERS_PER_ERROR, MAX_ERRORS = 10, 3

#: Letters A-Z become lower case; ASCII characters that are not letters or digits separate words.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_DIGITS = regex.compile("[0-9]+")


def normalized_words(text: str | None) -> str:
    """The text's lower-case words, joined by single spaces."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)
    return b" ".join(raw.split()).decode("utf-8", "surrogatepass")


@dataclass(frozen=True)
class Notice:
    phrase: str
    label: str
    errors: int
    pattern: regex.Pattern

    @staticmethod
    def of(phrase: str, label: str) -> Notice:
        errors = min(MAX_ERRORS, len(phrase) // CHARACTERS_PER_ERROR)
        return Notice(phrase, label, errors, regex.compile(rf"(?b)(?<= )(?:{regex.escape(phrase)}){{e<={errors}}}(?= )"))

    def matches(self, padded: str, start: int, stop: int) -> Iterator[regex.Match]:
        """The closest match in padded[start:stop], and those in what is left before and behind it."""
        parts = [(start, stop)]
        while parts:
            start, stop = parts.pop()
            if stop - start >= len(self.phrase) - self.errors and (match := self.pattern.search(padded, start, stop)):
                yield match
                parts += [(match.end(), stop), (start, match.start())]

    def seeds(self) -> list[tuple[int, str]]:
        """Where each of the errors + 1 pieces of the phrase starts, and the piece."""
        cuts = [round(k * len(self.phrase) / (self.errors + 1)) for k in range(self.errors + 2)]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]


def _count_spaces(text: str, places: list[tuple]) -> Iterator[tuple]:
    """The places in text order, their starts replaced by the number of spaces before them; reads the text once."""
    at = spaces = 0
    for start, *rest in sorted(places):
        spaces += text.count(" ", at, start)
        at = start
        yield spaces, *rest


class NoticeFinder:
    def __init__(self, notices: dict[str, str]):
        self.notices = [Notice.of(*item) for item in notices.items()]
        seeds: dict[str, list[tuple[int, int]]] = {}
        for k, notice in enumerate(self.notices):
            for offset, seed in notice.seeds():
                seeds.setdefault(seed, []).append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.automaton.add_word(seed, (len(seed), uses))
        self.automaton.make_automaton()

    def find(self, words: str) -> list[tuple[str, int, int, int, int]]:
        """Places of notices as (label, first word, words, errors, notice length), in text order."""
        padded = f" {words} "
        windows: dict[int, list[list[int]]] = {}
        for end, (length, uses) in self.automaton.iter(padded):
            for k, offset in uses:
                notice = self.notices[k]
                start = max(end + 1 - length - offset - notice.errors - 1, 0)
                stop = start + len(notice.phrase) + 2 * notice.errors + 2
                spans = windows.setdefault(k, [])
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], stop)
                else:
                    spans.append([start, stop])
        found = []
        for k, spans in windows.items():
            notice = self.notices[k]
            for start, stop in spans:
                for match in notice.matches(padded, start, min(stop, len(padded))):
                    if _DIGITS.findall(match[0]) == _DIGITS.findall(notice.phrase):  # a wrong version is another license
                        start_at = match.start() + len(match[0]) - len(match[0].lstrip())
                        n_words = match[0].strip().count(" ") + 1
                        found.append((start_at, n_words, notice.label, sum(match.fuzzy_counts), len(notice.phrase)))
        places = {(before - 1, *rest) for before, *rest in _count_spaces(padded, found)}
        return [(label, first, count, errors, length) for first, count, label, errors, length in sorted(places)]


def _base_places(words: str) -> list[tuple[int, str]]:
    padded, places = f" {words} ", []
    for phrase, label in BASE_NOTICES.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            places.append((at, label))
            at = padded.find(f" {phrase} ", at + 1)
    return list(_count_spaces(padded, places))


_PLACE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("errors", pa.int64())])


def find_notices(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): where license notices stand and what they name.

    n_base counts every place where a base notice stands word for word;
    first_word and last_word are the smallest and largest word number where one
    starts, null if there is none.  labels adds the licenses of notices found
    with errors.  score is the likeness of the closest notice: 1 for an exact
    one, 0 for none.  places lists all notices with their spans.  A null text
    counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(BASE_NOTICES | MORE_NOTICES)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = normalized_words(text.as_py())
                base, places = _base_places(words), finder.find(words)
                starts, labels = [at for at, _ in base], {label for _, label in base}
                closeness = [1 - errors / length for _, _, _, errors, length in places]
                rows.append(
                    {
                        "n_words": words.count(" ") + bool(words),
                        "n_base": len(base),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(labels)),
                        "labels": ",".join(sorted(labels | {place[0] for place in places})),
                        "score": 1.0 if base else max(closeness, default=0.0),
                        "places": [dict(zip(("label", "first_word", "n_words", "errors"), place)) for place in places],
                    }
                )
            columns = [pa.array([r[name] for r in rows], kind) for name, kind in _FOUND]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *(name for name, _ in _FOUND)])

    place = "array<struct<label: string, first_word: long, n_words: long, errors: long>>"
    schema = T.StructType.fromDDL(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        f"score double, places {place}"
    )
    return documents.select("doc_id", "text").mapInArrow(run, T.StructType([documents.schema["doc_id"], *schema.fields]))


_FOUND = [
    ("n_words", pa.int64()),
    ("n_base", pa.int64()),
    ("first_word", pa.int64()),
    ("last_word", pa.int64()),
    ("base_labels", pa.string()),
    ("labels", pa.string()),
    ("score", pa.float64()),
    ("places", pa.list_(_PLACE)),
]


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return find_notices(read_table(spark, tables_dir, "documents"))
