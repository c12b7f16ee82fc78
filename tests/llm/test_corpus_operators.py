"""Operators that compare documents or vectors with each other, against brute force on small rows."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import near_duplicates, repeated_lines, repeated_passages, token_mixing, vector_search
from tallyspark.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, n long, line int"


def edits(a, b):
    above = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        above = row
    return above[-1]


def made_documents(seed=4):
    """Texts with copies, near copies and shared passages, made for these tests."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", " \n ", "one two", "ONE  two", "a b c d e"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(20, 160))
        for _ in range(rng.randint(1, 5)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                copy[10:10] = passage[: rng.choice([49, 50, 60])]
            texts.append(" ".join(copy))
    rows = [(i, text, 1, 1) for i, text in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], rows[7]]


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(40)]
    expected = components({n for link in links for n in link}, links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {n: expected[n] for a, b in links if a != b for n in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_sketches_never_overstate_a_difference():
    rng = np.random.default_rng(8)
    for n, m, shared in [(5, 5, 5), (300, 400, 100), (3000, 4200, 2500), (900, 20000, 10), (1200, 1000, 0)]:
        values = np.unique(rng.integers(0, 1 << 64, n + m, dtype=np.uint64))
        x, y = np.sort(rng.permutation(values)[:n]), None
        y = np.union1d(np.setdiff1d(values, x)[: m - shared], x[:shared])
        found = near_duplicates.least_difference(near_duplicates.count_sketch(x), near_duplicates.count_sketch(y))
        assert len(x) == n and found <= len(np.setxor1d(x, y))
        assert found > 0 or n == shared
    crowded = np.arange(2000, dtype=np.uint64)  # one part holds more than a count can say
    assert near_duplicates.least_difference(near_duplicates.count_sketch(crowded), near_duplicates.count_sketch(crowded[:700])) <= 1300


@pytest.mark.parametrize("seed", [4, 5])
def test_near_duplicates_equal_brute_force(spark, seed):
    rows = made_documents(seed)
    sets = {}
    for doc_id, text, *_ in rows:
        found = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    links = [
        (a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    expected = components(sets, links)
    found = near_duplicates.similar_documents(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == {(k, len(s), expected[k]) for k, s in sets.items()}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 1, 1), (1, "A b c d e f", 1, 1), (2, "x y z", 1, 1), (4, None, 1, 1)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, DOCUMENT))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4] and kept.columns == ["doc_id", "text", "n", "line"]
    assert near_duplicates.keep_one_of_each(kept.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    rows = made_documents()
    texts = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in rows}
    first = {}
    for doc_id in sorted(texts):
        for i in range(len(texts[doc_id]) - 49):
            first.setdefault(tuple(texts[doc_id][i : i + 50]), doc_id)
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert len(found) == len(rows) and any(r.n_removed for r in found)
    for row in found:
        words = texts[row.doc_id]
        gone = {i + k for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < row.doc_id for k in range(50)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_edit_distance_and_segments():
    rng = random.Random(6)
    for _ in range(3_000):
        a = "".join(rng.choices("abc", k=rng.randint(3, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        b = "".join(b)
        assert repeated_lines.within_edits(a, b) == (edits(a, b) <= 2)
        if edits(a, b) <= 2 and len(b) >= 3:
            short, long = sorted((a, b), key=len)
            (lines,) = repeated_lines.read_lines(pa.array([f"{short}\n{long}"]))
            filed, probes = lines.segment_keys()[0], lines.probe_keys()[1]
            assert set(filed.tolist()) & set(probes.tolist())
            turned = lines.pair_sketches()
            assert int(turned[0] ^ turned[1]).bit_count() <= 4 * edits(a, b)


def test_line_removal_keeps_columns_of_any_name(spark):
    rows = [(1, "a line\nanother", 1, "x", None), (2, "a line\nmore", 2, None, "y"), (3, None, 3, "z", "z")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, repeated long, `row` string, `a.b` string")
    found = repeated_lines.remove_repeated_lines(documents)
    assert found.columns == documents.columns
    assert sorted(map(tuple, found.collect())) == [rows[0], (2, "more", *rows[1][2:]), rows[2]]


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdef ", k=rng.randint(15, 40))) for _ in range(30)]
    rows = []
    for doc_id in range(40):
        text = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(lines))
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                line[rng.randrange(len(line))] = rng.choice("xyz")
            text.append("".join(line))
        rows.append((doc_id, "\n".join(text) if doc_id % 9 else None, 1, 1))
    expected, seen = {}, []
    for doc_id, text, *_ in rows:
        kept = []
        for line in text.split("\n") if text else []:
            content = line.strip()
            long = len(content) >= repeated_lines.MIN_CHARACTERS
            if content not in seen and not (long and any(len(old) >= repeated_lines.MIN_CHARACTERS and edits(content, old) <= 2 for old in seen)):
                kept.append(line)
            if content:
                seen.append(content)
        expected[doc_id] = None if text is None else "\n".join(kept)
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame([*rows, rows[3]], DOCUMENT))
    assert found.columns == ["doc_id", "text", "n", "line"] and found.count() == 41
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_short_lines_are_removed_only_if_equal(spark):
    texts = ["Share\n\nOne.\n  Share", " \nshare\nOne.\n\nTwo!", None, "One.", "x\n" * 100_000]
    rows = [(i, text, 1, 1) for i, text in enumerate(texts)]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, DOCUMENT)).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["Share\n\nOne.", " \nshare\n\nTwo!", None, "", "x\n"]


def template_lines(n, digits, seed=3):
    """Different lines of one template, made for these tests."""
    rng = random.Random(seed)
    numbers = rng.sample(range(10**digits), n)
    return [(i, f"Reference {number:0{digits}} of the {'' if i % 5 else 'last '}annual report", 1, 1) for i, number in enumerate(numbers)]


def test_lines_of_one_template_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "CROWD", 2)
    rows = template_lines(150, 4)
    rows += [(150, f"{rows[7][1]}\n{rows[9][1]}s", 1, 1), (151, rows[3][1][1:-1], 1, 1)]
    expected, seen = {}, []
    for doc_id, text, *_ in rows:
        lines = text.split("\n")
        kept = []
        for line in lines:
            if not any(edits(line, old) <= 2 for old in seen):
                kept.append(line)
            seen.append(line)
        expected[doc_id] = "\n".join(kept)
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, DOCUMENT))
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_lines_of_one_template_do_not_all_meet(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "CROWD", 5)
    documents = spark.createDataFrame(template_lines(2_400, 9), DOCUMENT)
    pairs = repeated_lines.candidate_pairs(documents, documents.select("doc_id", F.lit(0).alias("line")))
    assert pairs.count() < 5 * 2_400


def test_no_task_files_lines_twice(spark, monkeypatch):
    written, write = [], repeated_lines.materialize

    def noted(table, name):
        stage = table._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
        written.append((name, stage.count("MapInArrow")))
        return write(table, name)

    monkeypatch.setattr(repeated_lines, "CROWD", 5)
    monkeypatch.setattr(repeated_lines, "materialize", noted)
    documents = spark.createDataFrame(template_lines(60, 9), DOCUMENT)
    repeated_lines.candidate_pairs(documents, documents.select("doc_id", F.lit(0).alias("line")))
    assert ("line-keys-again", 1) in written and max(steps for _, steps in written) == 1


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=10), 1)]) for i in range(300)]
    rows += [(300, None), (350, [float("nan")] * 10), (351, [None, 1.0] + [0.0] * 8), (352, []), (400, [1.0, 2.0]), (401, [1e18] * 10)]
    rows += [(7, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    expected = set()
    for query, q in {i: v for i, v in usable if i % 50 == 0}.items():
        scores = sorted((-min(2**63 - 1, max(-(2**63), sum(a * b for a, b in zip(q, v)))), i) for i, v in usable if i != query and len(v) == len(q))
        expected |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0"))
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_shortage_goes_to_siblings_first(spark):
    leaves = [("x", "a", 10), ("x", "b", 1000), ("y", "c", 1000), ("z", "d", 5)]
    table = spark.createDataFrame(leaves, "top string, leaf string, capacity long")
    found = {r.leaf: r.budget for r in token_mixing.allocate(table, ["top", "leaf"], {"top": {"x": 2.0}}, 400).collect()}
    # z lacks 95 of its 100, which x and y share 2:1; what a lacks goes to b alone
    assert found == pytest.approx({"a": 10, "b": 395 * 2 / 3 - 10, "c": 395 / 3, "d": 5})
    with pytest.raises(ValueError):
        token_mixing.allocate(table, ["top"], {"top": {"x": 0.0}}, 1)


def test_mix_meets_its_weights(spark):
    rows = [(i, "word " * (5 + i % 7), "big" if i < 3_000 else "small" if i < 3_100 else None) for i in range(3_110)]
    rows += [(9_999, None, "big"), (9_998, "", "small")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    levels = {"kind": F.col("n_tokens")}
    mixed = token_mixing.mix(documents, levels, {"kind": {"big": 3.0}}, target_share=0.5, max_epochs=4)
    totals = {r[0]: (r[1], r[2]) for r in mixed.groupBy("kind").agg(F.sum("n_tokens"), F.max("epoch")).collect()}
    size = {k: sum(len(t.split()) for _, t, s in rows if t and (s or "") == k) for k in ("big", "small", "")}
    assert totals[""] == (4 * size[""], 4)
    rest = 0.5 * sum(size.values()) - 4 * size[""]  # big and small share what the third group lacks, 3 to 1
    assert totals["big"][0] == pytest.approx(0.75 * rest, abs=12)
    assert totals["small"][0] == pytest.approx(0.25 * rest, abs=12)
    again = token_mixing.mix(documents.repartition(5), levels, {"kind": {"big": 3.0}}, target_share=0.5, max_epochs=4)
    chosen = ["doc_id", "epoch"]
    assert sorted(map(tuple, mixed.select(chosen).collect())) == sorted(map(tuple, again.select(chosen).collect()))
    assert token_mixing.mix(documents.limit(0), levels, {}).count() == 0


def shares(capacities, weights, budget):
    """The budget of each sibling: full groups take what they have, the others share the rest by weight."""
    budget, given, unfilled = min(budget, sum(capacities.values())), {}, set(capacities)
    while True:
        left, weight = budget - sum(given.values()), sum(weights.get(g, 1.0) for g in unfilled)
        full = {g for g in unfilled if capacities[g] * weight <= weights.get(g, 1.0) * left}
        if not full:
            return given | {g: left * weights.get(g, 1.0) / weight for g in unfilled}
        given |= {g: capacities[g] for g in full}
        unfilled -= full


def test_chosen_documents_equal_brute_force(spark):
    rng = random.Random(12)
    rows = [(i, "word " * rng.randint(0, 30), rng.choice("aab"), rng.choice("xxxxyz")) for i in range(600)]
    rows += [rows[5], (601, None, "a", "x"), (602, "one", None, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, top string, leaf string")
    weights = {"top": {"b": 5.0}, "leaf": {"z": 4.0}}
    mixed = token_mixing.mix(documents, {"top": F.col("top"), "leaf": F.col("leaf")}, weights, target_share=1.2, max_epochs=3)

    places = [token_mixing._order(F.lit(epoch), token_mixing.SEED).alias(f"at{epoch}") for epoch in range(4)]
    order = {r[0]: r[1:] for r in documents.select("doc_id", *places).collect()}
    leaves = {}
    for doc_id, text, top, leaf in rows:
        if n := len((text or "").split()):
            leaves.setdefault(top or "", {}).setdefault(leaf, []).append((doc_id, n))
    sizes = {top: {leaf: sum(n for _, n in held) for leaf, held in below.items()} for top, below in leaves.items()}
    total = sum(sum(below.values()) for below in sizes.values())
    expected = []
    for top, budget in shares({t: 3 * sum(s.values()) for t, s in sizes.items()}, weights["top"], 1.2 * total).items():
        for leaf, part in shares({g: 3 * n for g, n in sizes[top].items()}, weights["leaf"], budget).items():
            held, epochs = leaves[top][leaf], int(part // sizes[top][leaf])
            for doc_id, _ in held:
                before = sum(n for other, n in held if order[other][epochs] < order[doc_id][epochs])
                more = before < part - epochs * sizes[top][leaf]
                expected += [(doc_id, epoch) for epoch in range(1, epochs + more + 1)]
    assert sorted(map(tuple, mixed.select("doc_id", "epoch").collect())) == sorted(expected)
