"""Operators that work on one text at a time: tokens, licenses, languages, pages and quality."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyspark.llm import byte_bpe, language_mixture, license_notices, page_text, quality_rules, words

RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
BPE = byte_bpe.ByteBpe(RANKS)
REFERENCE = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, extra string, n_words long"


@pytest.fixture
def odd_documents(spark):
    rows = [
        (1, None, "en", None, 9),
        (2, "", None, "x", None),
        (3, "  \n\t ", "en", "x", 1),
        (4, "word " * 30_000, "en", "x", 1),
        (5, "twice the same row", "en", "x", 1),
        (5, "twice the same row", "en", "x", 1),
        (6, "naïve – 東京 🙂 end", None, None, None),
    ]
    return spark.createDataFrame(rows, DOCUMENT)


@given(st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=60))
@settings(max_examples=300, deadline=None)
def test_token_ids_equal_those_of_tiktoken(text):
    ids = BPE.encode(text).tolist()
    assert ids == REFERENCE.encode_ordinary(text)
    assert BPE.decode(ids) == text.encode()


def test_one_long_piece_is_merged_like_tiktoken():
    text = "".join(random.Random(3).choices("abcdefgh", k=20_000))
    assert BPE.encode(text).tolist() == REFERENCE.encode_ordinary(text)


def test_token_digests_of_odd_rows(odd_documents):
    for row in byte_bpe.round_trip_digests(odd_documents).join(odd_documents.dropDuplicates(["doc_id"]).select("doc_id", "text"), "doc_id").collect():
        ids = REFERENCE.encode_ordinary(row.text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_encoding_keeps_columns_and_replaces_token_ids(odd_documents):
    encoded = byte_bpe.encode_documents(odd_documents.withColumnRenamed("extra", "token_ids"))
    assert encoded.columns == ["doc_id", "text", "lang", "n_words", "token_ids"]
    assert encoded.count() == 7 and encoded.where("doc_id = 1").first().token_ids == []


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    text = "The quick  brown\tfox\x0bjumps over the lazy dog " * 50 + "x" * 3_000
    whole = words.word_hashes(text)
    monkeypatch.setattr(words, "BLOCK", 64)
    assert (words.word_hashes(text) == whole).all()
    assert len(whole) == len(WORD.findall(text)) and len(set(whole.tolist())) == len(set(WORD.findall(text)))


def test_short_texts_are_one_shingle():
    assert len(words.shingle_set("one two")) == 1
    assert words.shingle_set("One TWO").tolist() == words.shingle_set("one  two").tolist()
    assert len(words.shingle_set(None)) == len(words.shingle_set(" \n")) == 0


def test_license_notices(spark):
    texts = [
        "Released UNDER the MIT-license, cc by nc; and again: cc by nc",
        "licensed under the apache licence, version 2.0",  # one letter differs
        "the apache license version 1",
        "nothing here, cc by nd",
        None,
        "",
    ]
    rows = license_notices.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_base for r in rows] == [3, 0, 0, 0, 0, 0]
    assert (rows[0].n_words, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (13, 1, 10, "cc-by-nc,mit")
    assert rows[1].labels == "apache-2" and rows[1].base_labels == "" and 0.9 < rows[1].score < 1
    assert all(r.labels == "" and r.score == 0 and r.first_word is None for r in rows[2:])


def test_base_notices_equal_a_search_word_by_word(spark):
    rng = random.Random(11)
    parts = [*license_notices.BASE_NOTICES, "under the", "mit", "license", "cc", "by", "Version 2", "x"]
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(200)]
    found = license_notices.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        spoken = re.findall(r"[a-z0-9]+", texts[row.doc_id].lower())
        places = [
            (i, label)
            for phrase, label in license_notices.BASE_NOTICES.items()
            for i in range(len(spoken))
            if spoken[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(spoken), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(","))
        exact = {(p.first_word, p.label) for p in row.places if p.errors == 0}
        assert all(spoken[i] in {phrase.split()[0] for phrase in license_notices.BASE_NOTICES | license_notices.MORE_NOTICES} for i, _ in exact)


def test_license_notices_beside_closer_ones():
    finder = license_notices.NoticeFinder({"mozilla public license": "mpl", "apache license version 2": "apache-2"})
    words = "mozila public license mozilla public license mozilla publik license"  # misspelt for this test
    assert finder.find(words) == [("mpl", 0, 3, 1, 22), ("mpl", 3, 3, 0, 22), ("mpl", 6, 3, 1, 22)]
    words = "apoche licence version 2 apache license version 3"  # the closer one names another version
    assert finder.find(words) == [("apache-2", 0, 4, 2, 24)]


def test_languages_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language_mixture.document_languages(spark, f"{data_root}/sf0.01").join(documents, "doc_id")
    checked = found.where("held_out and lang is not null and lang_pred != 'und'").select("lang", "lang_pred", "score").collect()
    assert len(checked) > 100
    assert np.mean([r.lang == r.lang_pred for r in checked]) > 0.97
    assert all(0 <= r.score <= 1 for r in checked)


def test_a_text_in_two_languages_has_both(spark):
    english = ["the weather was good and they went to the old house by the sea"] * 20
    german = ["das wetter war gut und sie gingen zu dem alten haus an der see"] * 20
    rows = [(i, text, lang) for i, (text, lang) in enumerate([(t, "en") for t in english] + [(t, "de") for t in german])]
    model = language_mixture.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(1, english[0] + " " + german[0]), (2, english[0]), (3, "123 !!"), (4, None), (5, "")]
    found = language_mixture.identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), *model).collect()
    assert [r.languages for r in found] == [["de", "en"], ["en"], [], [], []]
    assert [r.lang_pred for r in found[1:]] == ["en", "und", "und", "und"]


def test_a_related_language_does_not_hide_a_third():
    likely = np.array([[0.49, 0.49, 0.01, 0.01], [0.48, 0.50, 0.01, 0.01], [0.01, 0.01, 0.49, 0.49]])
    found = language_mixture.infer_languages(np.log(likely.T), np.arange(4), np.array([400, 400, 50, 50]))
    assert set(found) == {0, 2} and found[2] == pytest.approx(0.1, abs=0.02)


def test_languages_equal_the_best_of_all_sets():
    rng = np.random.default_rng(5)

    def fit(likely, counts):
        weights = np.full(likely.shape[1], 1 / likely.shape[1])
        for _ in range(500):
            weights = sum(n * (row * weights) / (row @ weights) for n, row in zip(counts, likely)) / counts.sum()
        return sum(n * np.log(row @ weights) for n, row in zip(counts, likely))

    for size in (1, 2, 3, 1, 2, 3):
        likely = rng.dirichlet(np.full(30, 0.3), size=4).T + 1e-4
        likely /= likely.sum(axis=0)
        spoken = rng.choice(4, size, replace=False)
        counts = rng.multinomial(900, likely[:, spoken].mean(axis=1) / likely[:, spoken].mean(axis=1).sum())
        classes = np.flatnonzero(counts)
        cost = language_mixture.PENALTY * np.log(1 + counts.sum())
        sets = [s for k in range(1, 5) for s in itertools.combinations(range(4), k)]
        best = max(sets, key=lambda s: fit(likely[classes][:, s], counts[classes]) - cost * len(s))
        assert set(language_mixture.infer_languages(np.log(likely), classes, counts[classes])) == set(best)


def test_no_labelled_text_leaves_languages_undetermined(spark):
    documents = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_mixture.identify_languages(documents, *language_mixture.train(documents)).first().lang_pred == "und"


ARTICLE = "<h1>A title</h1><p>First  paragraph with <a href=x>one link</a> &amp; more\ntext.<p>Second <b>paragraph</b>, not closed."
EXPECTED = "A title\nFirst paragraph with one link & more text.\nSecond paragraph, not closed."


@pytest.mark.parametrize(
    "html, text",
    [
        (f"<body><nav><ul><li><a href=/>Home</a></ul></nav><article>{ARTICLE}</article><footer>&copy; us</footer>", EXPECTED),
        (f"<div class='cookie notice'>We use cookies, a lot of them, everywhere</div><main>{ARTICLE}</main>", EXPECTED),
        (f"<div>{ARTICLE}</div><section id='comments'><p>{'A reader writes. ' * 40}</section>", EXPECTED),
        (f"<script>var a='<p>no</p>';</script><style>p{{}}</style><div>{ARTICLE}</div><form>Name <input></form>", EXPECTED),
        ("plain words", "plain words"),
        ("<p>", ""),
        ("", ""),
        (None, ""),
        ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
    ],
)
def test_main_text(html, text):
    assert page_text.main_text(html) == text


def test_sparse_parts_of_an_article_stay():
    section = "<section>" + f"<p>{'long ' * 60}</p>" * 5 + "</section>"
    article = f"<article><h1>A title</h1><p>An introduction.</p>{section}<section><p>Short.</p><p>Shorter.</p></section></article>"
    lines = ["A title", "An introduction.", *[" ".join(["long"] * 60)] * 5, "Short.", "Shorter."]
    assert page_text.main_text(f"<div><p>Beside.</p></div>{article}").split("\n") == lines
    assert page_text.main_text(f"<main><h1>Above</h1>{article}</main>").split("\n") == ["Above", *lines]


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>",
        "<head><title>T</title><script>x()</script><div>{}</div>",
        "<head><title>T</title></head><body><div class='content has-sidebar'>{}</div><div class='left-sidebar'>Links</div></body>",
        "<body><div class='post no-comments'>{}</div><div class='comments'><p>A reader writes</p></div></body>",
        "<body><div id='nav'><a href=x>Home</a></div><div>{}<ul><li><a href=y>More pages</a></li></ul></div></body>",
    ],
)
def test_articles_in_plain_elements_stay_whole(page):
    body = "<div>" + f"<p>{'long ' * 60}</p>" * 5 + "</div>"
    lines = ["A title", "An introduction.", *[" ".join(["long"] * 60)] * 5]
    assert page_text.main_text(page.format(f"<h1>A title</h1><p>An introduction.</p>{body}")).split("\n") == lines


def test_page_rows_stay_whole(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<p>a b</p>", "x"), (2, "u", "<p>a b</p>", "x")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, page_text.extract_pages(pages).collect()), key=str) == [(1, None, "", 0), (2, "u", "a b", 3), (2, "u", "a b", 3)]


def expected_statistics(text):
    text = text or ""
    found = WORD.findall(text)
    runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_statistics(spark, odd_documents):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["a", "b#", "é", "\n", "\x0b", "|x"], k=rng.randint(0, 60))) for _ in range(200)]
    made = spark.createDataFrame([(100 + i, t, None, None, None) for i, t in enumerate(texts)], DOCUMENT)
    measured = quality_rules.with_statistics(odd_documents.union(made))
    for r in measured.select("row.text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect():
        assert tuple(r)[1:] == expected_statistics(r.text)


def test_rules_find_the_threshold_that_labels_follow():
    values = np.random.default_rng(1).random((2_000, len(quality_rules.FEATURES)))
    symbols, capitals = (quality_rules.FEATURES.index(f) for f in ("symbols_per_word", "capital_share"))
    poor = (values[:, symbols] > 0.8) | ((values[:, capitals] > 0.5) & (values[:, symbols] < 0.2))
    rules = quality_rules.learn_rules(values, poor)
    found = np.any([quality_rules._covered(rule, values) for rule in rules], axis=0)
    assert (found == poor).mean() > 0.97
    assert quality_rules.learn_rules(values, np.zeros(len(values), bool)) == []
    assert quality_rules.learn_rules(values[:0], poor[:0]) == []


def test_good_documents_stay_with_their_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    kept = quality_rules.keep_good_documents(documents, labels)
    assert kept.columns == documents.columns
    verdicts = labels.join(quality_rules.document_quality(spark, folder), "doc_id").where("not base_failed").collect()
    good = [r.kept for r in verdicts if r.quality == 1]
    poor = [r.kept for r in verdicts if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(poor) < 0.2
    assert quality_rules.keep_good_documents(documents.limit(0), labels.limit(0)).count() == 0


def test_verdicts_equal_rules_applied_row_by_row(spark):
    rng = np.random.default_rng(3)
    features = quality_rules.FEATURES
    rules = [
        tuple(quality_rules.Condition(str(rng.choice(features)), bool(rng.random() < 0.5), int(rng.integers(1, 8)) / 8) for _ in range(n))
        for n in (3, 2, 3, 1)
    ]
    rows = []
    for i in range(400):  # eighths, so that values often equal a threshold
        n_words = int(rng.integers(5, 60))
        rows.append((i, n_words, int(rng.integers(0, n_words // 3 + 1)), *(int(v) / 8 for v in rng.integers(0, 9, len(features)))))
    schema = "doc_id long, n_words long, n_repeat_words long, " + ", ".join(f"{f} double" for f in features)
    expected = set()
    for doc_id, n_words, n_repeated, *values in rows:
        value = dict(zip(features, values))
        held = [all(value[c.feature] >= c.threshold if c.at_least else value[c.feature] <= c.threshold for c in rule) for rule in rules]
        failed = n_words < 10 or n_repeated / n_words > 0.2
        expected.add((doc_id, failed, held.index(True) + 1 if any(held) else None, not failed and not any(held)))
    judged = quality_rules.judge(spark.createDataFrame(rows, schema), rules)
    assert set(map(tuple, judged.select("doc_id", "base_failed", "rule", "kept").collect())) == expected
    assert {kept for *_, kept in expected} == {True, False}
