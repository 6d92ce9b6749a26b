"""Small input tables with edge cases and dirty data that still conform to their schemas.

All posts, comments, names and malformed records are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "NA",
    "null",
    "[deleted]",
    "the of and",
    "LOVED it!!! Best movie, 10/10.",
    'He said "bad", then \\"worse\\" \\',
    "  outer space  ",
    "line one\r\nline two\rthree\nfour. Five? Six!Seven",
    "#Venom is venomous; the Black Widow's ticket",
    "black the widow beats Shang-Chi and wanda   VISION",
    "Television isn't spider-man",
    "x ab twelveletter thirteenchars a1 42 m0vie",
    "naïve CAFÉ café фильм 電影 🎬great🎬 𝒜𝒷𝒸 ＡＢＣ",
    "geese mice leaves went t.h.e mo-vies o.f.f",
    "﻿deadpool good bad\u0085great​great\x1fgreat",
    "Dr. Avenger... really?!  Yes. ",
    "eternals",
    '"',
    ",\x00,",
)
WORDS = (
    "good",
    "Bad",
    "great!",
    "loved",
    "hates",
    "movies",
    "the",
    "screen",
    "geese",
    "venom",
    "avengers",
    "spiderman",
    "black",
    "widow",
    "plot.",
    "score",
    "café",
    "isn't",
    "zebra",
)
INVALID_TIMESTAMPS = (
    None,
    "",
    "NaT",
    "2023-02-30 10:00:00",
    "2023-03-07 24:00:00",
    "2023-03-07 10:00:60",
    "2023-3-7 10:00:00",
    " 2023-03-07 10:00:00",
    "2023-03-07 10:00:00\n",
    "2023-03-07T10:00:00",
    "2023-03-07",
    "0000-03-07 10:00:00",
)
# This local time does not exist in New York because of the DST transition.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)
COMMUNITIES = (
    "memes",
    "memes",
    "memes",
    "Memes",
    " memes",
    "",
    None,
    "films",
    "é",
    "𝒜",
    "ｚ",
)
FIRST_DAY = date(2023, 2, 20)
N_DAYS = 30
N_POSTS = 60

STOP_WORDS = [
    (word,) for word in ("the", "the", "of", "and", "is", "it", "isn't", "go", "off")
]
LEMMAS = [
    ("loved", "love"),
    ("loved", "love"),
    ("hates", "hate"),
    ("movies", "movie"),
    ("leaves", "leave"),
    ("leaves", "leaf"),
    ("went", "go"),
    ("geese", "mice"),
    ("mice", "mouse"),
    ("avengers", "avenger"),
    ("widow's", "widow"),
    ("worse", "bad"),
    ("best", "good"),
]
LEXICON = [
    ("good", 2),
    ("great", 3),
    ("love", 3),
    ("bad", -2),
    ("hate", -3),
    ("plot", 0),
]

VALID_RECORD = '0,1,2,"a, ""b""\r\nc",3.0,NaT,Mon,4,NA,-5,,6'
RECORDS = (
    VALID_RECORD,
    "99" + VALID_RECORD,
    'x,1,2,"",,,,, \\ ,007,"""",-0',
    '0,"9223372036854775807",-9223372036854775808.0,,,,,2147483647,,,,-2147483648',
    None,
    "",
    " ",
    '0,1,2,"cut off',
    '0,1,2,a"b,3,,,4,,5,,6',
    '0,1,2,"a"b,3,,,4,,5,,6',
    "0,1,2,a\nb,3,,,4,,5,,6",
    VALID_RECORD + "\n",
    VALID_RECORD + ",",
    "0,1,2",
    "0,1,2,,3.5,,,,,,,",
    "0,1,2,,+3,,,,,,,",
    "0,1,2,, 3,,,,,,,",
    '0,1,2,,"3\n",,,,,,,',
    "0,1,2,,٣,,,,,,,",
    "0,1,2,,,,,2147483648,,,,",
    "0,9223372036854775808,2,,,,,,,,,",
    "0,,2,,x,,,,,,,",
    '0,"",2,,,,,,,,,',
    "0,1,,,,,,,,,,",
)


def tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = _DataGenerator(7)
    return {
        "threads": rng.with_repeats(_generate_threads(rng)),
        "thread_exports": [
            (n, "a.csv", n, text) for n, text in enumerate((",id", *RECORDS))
        ],
        "submissions": rng.with_repeats(_generate_submissions(rng)),
        "post_comments": rng.with_repeats(_generate_post_comments(rng)),
        "post_labels": _generate_post_labels(rng),
        "post_embeddings": _generate_post_embeddings(rng),
        "model_scores": rng.with_repeats(_generate_model_scores(rng)),
        "price_history": rng.with_repeats(_generate_price_history(rng)),
        "daily_quotes": rng.with_repeats(_generate_daily_quotes(rng)),
        "stop_words": STOP_WORDS,
        "lemmas": LEMMAS,
        "lexicon": LEXICON,
        "encoder_vectors": _generate_encoder_vectors(rng),
        "sentiment_network": _generate_sentiment_network(rng),
    }


class _DataGenerator(random.Random):
    def mostly(self, value: object, *edge_cases: object) -> object:
        return self.choice(edge_cases) if self.random() < 0.1 else value

    def text(self, number: int) -> str | None:
        """Return ``EDGE_CASE_TEXTS[number]``, or a random sentence once those are exhausted."""
        sentence = " ".join(self.choices(WORDS, k=self.randint(1, 12)))
        return EDGE_CASE_TEXTS[number] if number < len(EDGE_CASE_TEXTS) else sentence

    def number(self) -> int | None:
        return self.mostly(self.randint(-2, 5), None, 0, 1000)

    def price(self) -> float | None:
        return self.mostly(
            float(self.randint(98, 102)), None, math.nan, math.inf, -math.inf
        )

    def weights(self, count: int) -> list[float]:
        return [self.gauss(0, 1) for _ in range(count)]

    def time(self) -> datetime:
        start = datetime.combine(FIRST_DAY, datetime.min.time())
        return self.mostly(
            start + timedelta(minutes=self.randrange(N_DAYS * 1440)), DST_GAP_TIME
        )

    def time_text(self, number: int) -> str | None:
        """Return a random timestamp string or an invalid value, depending on ``number``.

        The indices immediately after ``EDGE_CASE_TEXTS`` map to ``INVALID_TIMESTAMPS`` in order.
        """
        index = number - len(EDGE_CASE_TEXTS)
        return (
            INVALID_TIMESTAMPS[index]
            if 0 <= index < len(INVALID_TIMESTAMPS)
            else str(self.time())
        )

    def fetch_times(self) -> list[datetime]:
        return [datetime(2023, 4, day) for day in range(1, self.choice((2, 2, 3, 4)))]

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_threads(rng: _DataGenerator) -> list[tuple]:
    def make_post(n: int) -> tuple:
        weekday = rng.mostly(
            rng.choice(("Mon", "Tue", "Sun")), None, "mon", "", "It's `1.5`"
        )
        return n, rng.text(n), rng.number(), rng.time_text(n), weekday, rng.number()

    posts = [make_post(n) for n in range(N_POSTS)]
    edited_posts = [(n, "edited venom", *rest) for n, _, *rest in posts[:9]] + [
        (0, "", *posts[0][2:])
    ]
    post_rows = posts + edited_posts + rng.choices(posts, k=130) + [posts[-1]] * 100
    rng.shuffle(post_rows)
    return [
        (n, *fields, rng.text(n), rng.number(), rng.time_text(n), rng.number())
        for n, fields in enumerate(post_rows)
    ]


def _generate_submissions(rng: _DataGenerator) -> list[tuple]:
    def make_submission(n: int, fetched_at: datetime) -> tuple:
        community = "memes" if n < len(EDGE_CASE_TEXTS) else rng.choice(COMMUNITIES)
        texts = rng.text(n), rng.text(n), rng.mostly(rng.text(n), *EDGE_CASE_TEXTS)
        return (
            n,
            community,
            *texts,
            rng.number(),
            rng.mostly(rng.time(), None),
            fetched_at,
        )

    empty_post = (N_POSTS, "quiet", None, "", None, 1, None, datetime(2023, 4, 1))
    return [
        empty_post,
        *(make_submission(n, ts) for n in range(N_POSTS) for ts in rng.fetch_times()),
    ]


def _generate_post_comments(rng: _DataGenerator) -> list[tuple]:
    def make_comment(n: int, fetched_at: datetime) -> tuple:
        post_id = rng.choice((3, rng.randrange(N_POSTS + 10), n % N_POSTS))
        community_and_author = rng.choice(COMMUNITIES), rng.choice(
            (None, "", "bot", "bot", f"user{n}")
        )
        created_at = rng.mostly(rng.time(), None)
        return (
            n,
            post_id,
            *community_and_author,
            rng.text(n),
            rng.number(),
            created_at,
            fetched_at,
        )

    return [make_comment(n, ts) for n in range(120) for ts in rng.fetch_times()]


def _generate_post_labels(rng: _DataGenerator) -> list[tuple]:
    span = {"span_begin": 0, "span_end": 999, "result": "positive"}
    spans = (None, [], [span], [span, span], [None, dict.fromkeys(span)])
    classes = ("negative", "neutral", "positive", "positive")
    return [
        (
            n,
            rng.mostly(rng.choice(classes), None, "unsure", "Positive"),
            rng.choice(spans),
        )
        for n in range(N_POSTS + 5)
    ]


def _generate_post_embeddings(rng: _DataGenerator) -> list[tuple]:
    ones = [1.0] * 31
    edge_cases = [
        None,
        [],
        ones,
        [*ones, None],
        [*ones, math.nan],
        [*ones, math.inf],
        *[[0.0] * 32] * 2,
    ]
    valid_vectors = [
        [rng.gauss(n % 3, 1 + dim % 5) for dim in range(32)] for n in range(N_POSTS)
    ]
    return list(enumerate(edge_cases + valid_vectors))


def _generate_model_scores(rng: _DataGenerator) -> list[tuple]:
    invalid_probs = (
        None,
        [],
        [0.5, 0.5],
        [0.2, None, 0.8],
        [math.nan, 0, 1],
        [-0.1, 0, 1],
        [0, 0, 0, 1],
    )

    def make_score(n: int, model: str) -> tuple:
        label = rng.mostly(
            rng.choice(("negative", "neutral", "positive")), None, "unsure"
        )
        probs = (
            invalid_probs[n]
            if n < len(invalid_probs)
            else rng.choices((0.0, 0.1, 0.25, 0.5, 0.9, 1.0), k=3)
        )
        return n, model, label, probs

    single_class = [(n, "one class", "positive", [0.1, 0.2, n / 4]) for n in range(3)]
    never_positive = [
        (n, "shy", label, [1, 0, 0]) for n, label in enumerate(("positive", "neutral"))
    ]
    scores = [make_score(n, model) for n in range(60) for model in ("a", "A")]
    return [*scores, *single_class, *never_positive, (0, "unusable", "positive", None)]


def _generate_price_history(rng: _DataGenerator) -> list[tuple]:
    days = [FIRST_DAY + timedelta(n) for n in range(N_DAYS) if n % 7 < 5]
    varying_series = [
        (symbol, day, rng.price(), 1.0, None)
        for symbol in ("a", "A", "")
        for day in days
    ]
    constant_series = [("flat", day, 0.1, None, 1) for day in days]
    short_series = [("one", days[0], 5.0), ("two", days[0], 5.0), ("two", days[3], 4.0)]
    return [
        *varying_series,
        *constant_series,
        *short_series,
        ("never", days[0], math.nan),
    ]


def _generate_daily_quotes(rng: _DataGenerator) -> list[tuple]:
    days = [FIRST_DAY + timedelta(n) for n in range(N_DAYS) if n % 7 < 5]
    valid_dates = [f"{day.month}/{day.day}/23" for day in days] + [
        f"{d:%m/%d/%y}" for d in days[::3]
    ]
    invalid_dates = [
        None,
        "",
        "Total",
        "2/30/23",
        "13/1/23",
        "3/7/2023",
        " 3/7/23",
        "3/7/23\n",
        "0/1/23",
    ]
    return [
        (text, rng.price(), rng.price(), rng.number())
        for text in valid_dates + invalid_dates
    ]


def _generate_encoder_vectors(rng: _DataGenerator) -> list[tuple]:
    valid_ngrams = (
        "good",
        "bad",
        "great",
        "love",
        "movie",
        "black widow",
        "good bad",
        "café",
        "",
    )
    edge_cases = {
        "plot": None,
        "score": rng.weights(63),
        "screen": [*rng.weights(63), None],
        "zebra": [*rng.weights(63), math.nan],
        "eternals": [0.0] * 64,
        "edited": [0.5] * 64,
        "edited venom": [-0.5] * 64,
    }
    return [*((ngram, rng.weights(64)) for ngram in valid_ngrams), *edge_cases.items()]


def _generate_sentiment_network(rng: _DataGenerator) -> list[tuple]:
    valid_units = [(rng.gauss(0, 1), rng.weights(64), rng.weights(3)) for _ in range(9)]
    invalid_units = [
        (math.nan, rng.weights(64), rng.weights(3)),
        (9.0, rng.weights(65), rng.weights(3)),
        (9.0, rng.weights(64), [1.0, math.inf, 1.0]),
        (9.0, rng.weights(64), [1.0, 1.0]),
    ]
    return [
        (unit_id, *unit) for unit_id, unit in enumerate(valid_units + invalid_units)
    ]
