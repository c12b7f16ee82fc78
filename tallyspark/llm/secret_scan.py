"""Search for passwords, keys and other secrets in texts, narrowed down by an index of letter triples.

A text can only match a rule if it holds certain runs of three characters;
which ones follows from the rule's pattern.  The index lists the documents of
each such triple, and a rule is tried only on documents that are listed for all
triples of one of its alternatives.  Rules without certain triples are tried on
every text.  All of it is made of built-in column functions.
"""

from __future__ import annotations

import re._parser as pattern_parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import join_measured, read_table
from tallyspark.session import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  Matches are taken from left to right; those whose group is shorter than `least` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Formats that services publish for their keys and tokens.
SERVICE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("login_url", r"://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
)
RULES = BASE_RULES + SERVICE_RULES

#: Most strings that an alternative is spelled out into before its triples are taken.
_MOST_STRINGS = 32
#: Numbers added up one by one; longer lists are added up in stretches of this length.
_STRETCH = 64


# Triples that every match of a pattern holds

#: A query is a set of alternatives, each a set of triples that all have to occur; the empty alternative always holds.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset({frozenset()})


def _either(*queries: Query) -> Query:
    every = frozenset().union(*queries)
    return frozenset(a for a in every if not any(b < a for b in every))


def _both(a: Query, b: Query) -> Query:
    return _either(frozenset(x | y for x in a for y in b)) if len(a) * len(b) <= _MOST_STRINGS else min(a, b, key=len)


def _spelled_out(strings: set[str]) -> Query:
    return _either(frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings))


def _strings(item: tuple) -> set[str] | None:
    """All strings that one element of a parsed pattern stands for, lower-cased; None if they are many."""
    name, value = str(item[0]), item[1]
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "AT":
        return {""}
    if name == "IN":
        found = [_strings(x) for x in value]
    elif name == "BRANCH":
        found = [_strings_of_all(x) for x in value[1]]
    elif name == "SUBPATTERN":
        found = [_strings_of_all(value[3])]
    elif name == "MAX_REPEAT" and value[1] != pattern_parser.MAXREPEAT and value[1] <= _MOST_STRINGS:
        found = [_strings_of_all(list(value[2]) * n) for n in range(value[0], value[1] + 1)]
    else:
        return None
    every = set().union(*(x or () for x in found))
    return every if all(x is not None for x in found) and len(every) <= _MOST_STRINGS else None


def _strings_of_all(items) -> set[str] | None:
    every = {""}
    for item in items:
        found = _strings(item)
        if found is None or len(every) * len(found) > _MOST_STRINGS:
            return None
        every = {a + b for a in every for b in found}
    return every


def _triples(items) -> Query:
    query, run = ANYTHING, {""}
    for item in items:
        found = _strings(item)
        if found is not None and len(run) * len(found) <= _MOST_STRINGS:
            run = {a + b for a in run for b in found}
            continue
        query, run = _both(query, _spelled_out(run)), found or {""}
        if found is None:
            name, value = str(item[0]), item[1]
            if name == "SUBPATTERN":
                query = _both(query, _triples(value[3]))
            elif name == "BRANCH":
                query = _both(query, _either(*(_triples(x) for x in value[1])))
            elif name == "MAX_REPEAT" and value[0] > 0:
                query = _both(query, _triples(value[2]))
    return _both(query, _spelled_out(run))


def triple_query(pattern: str) -> Query:
    """Alternatives of character triples, one of which every text with a match holds when it is lower-cased."""
    return _triples(pattern_parser.parse(pattern))


# Index and candidates


def triple_index(documents: DataFrame, triples: list[str]) -> DataFrame:
    """Postings: triple and doc_id, for the given triples in the lower-cased texts."""
    plain = documents.select("doc_id", F.lower("text").alias("plain")).where("plain is not null")
    held = F.array_compact(F.array(*(F.when(F.contains("plain", F.lit(t)), F.lit(t)) for t in triples)))
    return plain.select("doc_id", F.explode(held).alias("triple"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """doc_id and the kinds of secret that its text may hold, of the rules that have certain triples."""
    queries = {r.kind: triple_query(r.pattern) for r in rules}
    wanted = [
        F.struct(F.lit(kind).alias("kind"), F.lit(number).alias("alternative"), F.lit(len(triples)).alias("needed"), F.lit(triple).alias("triple"))
        for kind, query in queries.items()
        for number, triples in enumerate(sorted(map(sorted, query)))
        for triple in triples
    ]
    terms = documents.sparkSession.range(1).select(F.inline(F.array(*wanted)))
    postings = materialize(triple_index(documents, sorted({t for q in queries.values() for a in q for t in a})), "secret-postings")
    met = postings.join(F.broadcast(terms), "triple").groupBy("doc_id", "kind", "alternative", "needed")
    whole = met.agg(F.count_distinct("triple").alias("found")).where("found = needed")
    return whole.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


# Verification


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _running_sums(numbers: Column) -> Column:
    """The sum of a list of ints up to each place, in stretches, so that long lists don't take quadratic time."""
    stretches = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _STRETCH)), lambda i: F.slice(numbers, i.cast("int") * _STRETCH + 1, _STRETCH))
    sums = F.transform(stretches, _sum)

    def within(part: Column, number: Column) -> Column:
        before = _sum(F.slice(sums, 1, number))
        return F.transform(part, lambda _, i: before + _sum(F.slice(part, 1, i + 1)))

    return F.when(F.size(numbers) > 0, F.flatten(F.transform(stretches, within))).otherwise(F.array().cast("array<int>"))


def _spans(documents: DataFrame, rule: Rule, order: int, text: Column) -> DataFrame:
    """Add the spans of one kind as a column of its name: start, order of the kind, end, kind."""
    pattern = F.lit(rule.pattern)
    steps = documents.withColumns({
        "_matches": F.regexp_extract_all(text, pattern, 0),
        "_kept": F.transform(F.regexp_extract_all(text, pattern, rule.group), lambda g: F.char_length(g) >= rule.least),
    })
    # what stands between the matches tells where they are
    between = F.when(F.size("_matches") > 0, F.split(text, rule.pattern, -1))
    steps = steps.withColumn("_steps", F.zip_with(F.slice(between, 1, F.size("_matches")), "_matches", lambda a, b: F.char_length(a) + F.char_length(b)))
    steps = steps.withColumn("_ends", F.when(F.size("_matches") > 0, _running_sums(F.col("_steps"))))

    def span(end: Column, i: Column) -> Column:
        start = end - F.char_length(F.get("_matches", i))
        return F.when(F.get("_kept", i), F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))

    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    found = F.coalesce(F.array_compact(F.transform("_ends", span)), empty)
    return steps.withColumn(rule.kind, found).drop("_matches", "_kept", "_steps", "_ends")


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id and, for each rule, a column of the spans that it finds.

    Spans count code points from 0, their end excluded, and are ordered by
    start.  A null or empty text has none.  Rows with the same doc_id, also a
    null one, are each searched on their own.
    """
    free = [r for r in rules if triple_query(r.pattern) == ANYTHING]
    listed = tuple(r for r in rules if r not in free)
    found = documents.select("doc_id", "text")
    if listed:
        possible = materialize(candidates(found, listed), "secret-candidates").withColumnRenamed("doc_id", "_doc")
        found = join_measured(found, possible, F.col("doc_id").eqNullSafe(F.col("_doc")), "left", 24 + 16 * F.size("kinds")).drop("_doc")
    for order, rule in enumerate(rules):
        text = F.col("text") if rule in free else F.when(F.array_contains("kinds", rule.kind), F.col("text"))
        found = _spans(found, rule, order, text)
    return found.select("doc_id", *(r.kind for r in rules))


def _listed(kinds: list[str]) -> Column:
    spans = F.array_sort(reduce(lambda a, b: F.concat(a, b), map(F.col, kinds)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of which kind each document holds, and where."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base, every = [r.kind for r in BASE_RULES], [r.kind for r in RULES]
    counts = [F.size(kind).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(every).alias("spans"))
