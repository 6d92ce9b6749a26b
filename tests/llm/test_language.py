"""Test language identification on synthetic languages."""

import random
from collections import Counter

import pytest

from tests.llm.samples import DOCS_SCHEMA, with_conflicting_columns, words
from threadlens.llm.language import LanguageModel

LABELLED_SCHEMA = "text string, lang string"
LANGUAGES = {
    "aa": "ka ti ro mu sen la po".split(),
    "bb": "ka ti sch ung ber la ö".split(),
    "cc": "ка ти ро му сен".split(),
}


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(1)
    rows = [
        (" ".join(words(rng, 30, LANGUAGES[lang])), lang)
        for lang in list(LANGUAGES) * 10
    ]
    edge_cases = [(None, "aa"), ("", "bb"), ("123", "dd"), ("kati", None), rows[0]]
    return LanguageModel.fit(
        with_conflicting_columns(table(LABELLED_SCHEMA, rows + edge_cases))
    )


def test_identifies_held_out_texts_with_unseen_words(table, model):
    rng = random.Random(2)
    expected = list(LANGUAGES) * 40
    texts = [
        rng.choice([" ", ""]).join(words(rng, 6, LANGUAGES[lang])).upper()
        for lang in expected
    ]
    result = sorted(model.identify(table(DOCS_SCHEMA, enumerate(texts))).collect())
    assert [row.lang_pred for row in result] == expected


def test_scores_match_hand_computed_values(table):
    model = LanguageModel.fit(
        table(LABELLED_SCHEMA, [("ab ab ab, cd", "x"), ("Ab cd cd cd", "y")])
    )
    texts = ["ab", "cd cd", "ab cd", "abq", "qdq"]
    result = sorted(model.identify(table(DOCS_SCHEMA, enumerate(texts))).collect())
    assert [row.lang_pred for row in result] == ["x", "y", "x", "x", "y"]
    assert [row.score for row in result] == pytest.approx(
        [3 / 4, 9 / 10, 1 / 2, 3 / 4, 3 / 4]
    )


def test_handles_edge_case_rows(table, model):
    long_text = "katiro " * 1000 + "кати " * 10**6
    input_rows = [
        (1, None),
        (2, ""),
        (3, "12 ́ !"),
        (4, "漢字"),
        (5, long_text),
        *[(None, "ро")] * 2,
    ]
    result = model.identify(
        with_conflicting_columns(table(DOCS_SCHEMA, input_rows), "score")
    ).collect()
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "aa"),
        (5, "cc"),
        *[(None, "cc")] * 2,
    ]
    assert Counter(row[:2] for row in result) == Counter(expected)
    scores = {row.doc_id: row.score for row in result}
    assert [scores[n] for n in range(1, 6)] == pytest.approx([0, 0, 0, 1 / 3, 1])


def test_training_sample_respects_byte_limit_and_includes_rare_language(table):
    majority_rows = [(word, "aa") for word in words(random.Random(3), 2000)]
    model = LanguageModel.fit(
        table(LABELLED_SCHEMA, [*majority_rows, ("ро", "cc")]), max_training_bytes=200
    )
    word_features = [row for row in model.gains.to_pylist() if row["order"] == 0]
    assert 150 < sum(len(row["feature"].encode()) for row in word_features) <= 200
    assert {row["lang"] for row in word_features} == {"aa", "cc"}


def test_handles_empty_tables(table, model):
    assert model.identify(table(DOCS_SCHEMA, [])).collect() == []
    untrained = LanguageModel.fit(table(LABELLED_SCHEMA, []))
    assert untrained.identify(table(DOCS_SCHEMA, [(1, "kati")])).collect() == [
        (1, "und", 0.0)
    ]
