"""The search for secrets against Python's own patterns.  All keys and passwords here are made up for the tests."""

import random
import re

import pytest

from tallyspark.llm import secret_scan as secrets

COLUMNS = "doc_id long, text string, kinds int, hex string"


def made_texts(seed):
    """Texts with invented credentials, near misses and odd characters."""
    rng = random.Random(seed)
    pieces = [
        "password", "PassWd", "secret", "token", "api_key", "APIKEY", "apikey", "=", ":", " = ", '": "', "' :  '", " ", "\n", "é", "\U0001f600", "K",
        "abc", "abcdef", "a1b2c3d4e5f6", "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Q" * 15, "0123456789abcdef" * 2, "ghp_" + "x1" * 18, "xoxb-1234567890",
        "AIza" + "b" * 35, "sk_live_" + "c" * 16, "eyJabcdefgh.eyJabcdefgh.abcdefgh", "-----BEGIN RSA PRIVATE KEY-----", "db://me:pass@host/", "deadbeef",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(300)]
    texts += [None, "", "token=token: abcdef", "secret = " + "f" * 5000, ("ab" * 12 + " ") * 700, "password:hunter22 " * 70]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)]
    return [*rows, (5, rows[6][1], 1, "x"), (None, "token: abcdefg", None, None), (None, "AKIA" + "Z" * 20, 1, "x")]


def expected(text, rule):
    found = re.finditer(rule.pattern, text or "", re.ASCII)
    return [(m.start(), m.end()) for m in found if len(m[rule.group]) >= rule.least]


@pytest.mark.parametrize("seed", [1, 2])
def test_spans_equal_a_plain_search(spark, seed):
    rows = made_texts(seed)
    found = secrets.find_secrets(spark.createDataFrame(rows, COLUMNS).repartition(3)).collect()
    found = sorted((str(r[0]), str([[(s.start, s.end) for s in spans] for spans in r[1:]])) for r in found)
    assert found == sorted((str(r[0]), str([expected(r[1], rule) for rule in secrets.RULES])) for r in rows)


def test_triples_follow_from_the_pattern():
    assert secrets.triple_query("AKIA[A-Z0-9]{16,}") == {frozenset({"aki", "kia"})}
    assert secrets.triple_query("[0-9a-f]{24,}") == secrets.ANYTHING
    assert secrets.triple_query("(abcd|ab)x?") == secrets.ANYTHING
    assert secrets.triple_query("(?:abc)+z*|def") == {frozenset({"abc"}), frozenset({"def"})}
    assert secrets.triple_query("(foo.*)?bar") == {frozenset({"bar"})}
    assert secrets.triple_query("a[bc]d") == {frozenset({"abd"}), frozenset({"acd"})}


@pytest.mark.parametrize("rule", secrets.RULES, ids=lambda r: r.kind)
def test_every_match_has_its_triples(rule):
    query = secrets.triple_query(rule.pattern)
    matches = [m[0].lower() for row in made_texts(3) for m in re.finditer(rule.pattern, row[1] or "")]
    assert matches and all(any(all(t in m for t in alternative) for alternative in query) for m in matches)


def test_no_python_worker_and_an_empty_table(spark):
    empty = secrets.find_secrets(spark.createDataFrame([], COLUMNS))
    assert empty.count() == 0
    assert "Python" not in empty._jdf.queryExecution().executedPlan().toString()
