"""Compare sentence span deduplication with a brute-force reference implementation."""

import random
import re
from collections import Counter

from tests.llm.samples import (
    DOCS_SCHEMA,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
    words,
)
from threadlens.llm.sentence_spans import SpanConfig, remove_repeated_spans


def is_span(sentences):
    n_words = sum(map(len, sentences))
    return n_words >= 30 or (n_words >= 20 and len(sentences) >= 3)


def brute_force_span_dedup(texts):
    seen, results = set(), []
    for text in texts:
        sentences = [
            tuple(s.split()) for s in re.split(r"(?<=\.)\s|\n", text) if s.split()
        ]
        removed = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                window = sentences[start:stop]
                if is_span(window) and not (
                    is_span(window[1:]) and is_span(window[:-1])
                ):
                    if sum(window, ()) in seen:
                        removed.update(range(start, stop))
                    seen.add(sum(window, ()))
        results.append(
            [w for n, s in enumerate(sentences) if n not in removed for w in s]
        )
    return results


def cleaned(table, texts, config=SpanConfig()):
    docs_df = table(DOCS_SCHEMA, enumerate(texts)).repartition(3)
    return [
        row.text for row in sorted(remove_repeated_spans(docs_df, config).collect())
    ]


def test_matches_brute_force(table):
    rng = random.Random(4)
    sentences = [
        generate_prose(rng, 1, rng.choice([1, 2, 5, 9, 14, 35])) for _ in range(14)
    ]
    separators = [" ", "\n", " \r\n"]
    texts = [
        "".join(
            rng.choice(sentences) + rng.choice(separators)
            for _ in range(rng.randrange(15))
        )
        for _ in range(150)
    ]
    assert [text.split() for text in cleaned(table, texts)] == brute_force_span_dedup(
        texts
    )


def test_keeps_only_first_occurrence_of_duplicate_passage(table):
    rng = random.Random(5)
    passage, (a, b, c, d) = generate_prose(rng, 6), (
        generate_prose(rng, 4) for _ in range(4)
    )
    texts = [f"{a} {passage}", f"{b} {passage}\n\n{c}", f"  {d}\n", passage]
    texts += texts[:1] * 50
    assert cleaned(table, texts) == [texts[0], f"{b}\n\n{c}", texts[2], *[""] * 51]


def test_removes_duplicates_not_aligned_to_sentence_boundaries(table):
    rng = random.Random(7)
    passages = [words(rng, size) for size in [50, 58, 76, 300] * 10]
    for passage in passages[1::4]:
        for position in (19, 23, 28, 32, 37):
            passage[position] += "."
    inputs = [
        [f"Start{n}", *passage, f"end{n}."] for n, passage in enumerate(passages * 2)
    ]
    results = [text.split() for text in cleaned(table, map(" ".join, inputs))]
    assert results[:40] == inputs[:40]
    for before, after in zip(inputs[40:], results[40:]):
        lengths = range(1, 22)
        assert any(
            after == before[:head] + before[-tail:]
            for head in lengths
            for tail in lengths
        )


def test_word_window_equal_to_sentence_is_not_its_own_duplicate(table):
    text = generate_prose(random.Random(8), 200, 30)
    assert cleaned(table, [text]) == [text]


def test_spans_with_fixed_sentence_count(table):
    config = SpanConfig(sentences=2, min_words=1, enough_words=1000)
    texts = ["One. Two! Three?", 'Zero. Two! Three? "Four." One.']
    assert cleaned(table, texts, config) == [texts[0], 'Zero. "Four." One.']


def test_edge_case_rows(table):
    rng = random.Random(6)
    text = generate_prose(rng, 5)
    long_text = generate_prose(rng, 80_000)
    unchanged_rows = [(1, None), (2, ""), (3, " \n"), (4, "Hi."), (5, "Hi.")]
    unchanged_rows += [(6, text), (6, text), (None, text)]
    docs_df = table(DOCS_SCHEMA, [*unchanged_rows, (7, f"{long_text} {text}")])
    result = remove_repeated_spans(
        with_conflicting_columns(docs_df, "removed_spans")
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [*unchanged_rows, (7, long_text)]
    )
    start = len(long_text.encode()) + 1
    removed = [(row.doc_id, *span) for row in result for span in row.removed_spans]
    assert removed == [
        (7, start, start + len(text.encode()))
    ] and preserves_conflicting_columns(result)


def test_empty_input(table):
    assert remove_repeated_spans(table(DOCS_SCHEMA, [])).collect() == []
