"""Explicit schemas for the input tables. Schema inference is not used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_NUMBERS = ArrayType(_DOUBLE)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# One row per comment, with denormalized post fields. Rows with the same comment_id are duplicates.
THREADS_SCHEMA = _build_schema(
    comment_id=_BIGINT,
    submission_id=_BIGINT,
    content=_TEXT,
    score=_BIGINT,
    timestamp_init=_TEXT,
    submission_weekday=_TEXT,
    submission_length=_INT,
    comment_body=_TEXT,
    comment_score=_BIGINT,
    timestamp_comment=_TEXT,
    comment_length=_INT,
)

# Thread rows after text cleaning and sentiment labelling.
CLEANED_THREADS_SCHEMA = StructType(
    THREADS_SCHEMA.fields
    + _build_schema(
        cleaned_submission=_TEXT,
        submission_words=ArrayType(_TEXT),
        submission_sentiment=_TEXT,
        cleaned_comment=_TEXT,
        comment_words=ArrayType(_TEXT),
        comment_sentiment=_TEXT,
    ).fields
)

INPUT_SCHEMAS = {
    "threads": THREADS_SCHEMA,
    # Unparsed thread CSV text, one row per record. Record 0 of each file is its header.
    "thread_exports": _build_schema(
        record_id=_BIGINT, file_name=_TEXT, record_no=_INT, csv_text=_TEXT
    ),
    # The raw dump: one row per fetch of a post, and one per fetch of a comment.
    "submissions": _build_schema(
        submission_id=_BIGINT,
        subreddit=_TEXT,
        author_id=_TEXT,
        title=_TEXT,
        selftext=_TEXT,
        score=_BIGINT,
        created_utc=_TIME,
        retrieved_at=_TIME,
    ),
    "post_comments": _build_schema(
        comment_id=_BIGINT,
        submission_id=_BIGINT,
        subreddit=_TEXT,
        author_id=_TEXT,
        body=_TEXT,
        score=_BIGINT,
        created_utc=_TIME,
        retrieved_at=_TIME,
    ),
    # Annotator labels and sentence embeddings, at most one row per post.
    "post_labels": _build_schema(
        submission_id=_BIGINT,
        sentiment=_TEXT,
        annotations=ArrayType(
            _build_schema(span_begin=_INT, span_end=_INT, result=_TEXT)
        ),
    ),
    "post_embeddings": _build_schema(
        submission_id=_BIGINT, embedding=ArrayType(FloatType())
    ),
    # Logged class probabilities. Rows with the same example_id and model_name are duplicates.
    "model_scores": _build_schema(
        example_id=_BIGINT, model_name=_TEXT, actual=_TEXT, probs=_NUMBERS
    ),
    # Prices of other stocks. Rows with the same symbol and trade_date are duplicates.
    "price_history": _build_schema(
        symbol=_TEXT,
        trade_date=DateType(),
        open_price=_DOUBLE,
        close_price=_DOUBLE,
        volume=_BIGINT,
    ),
    # Raw daily quotes for the studio's stock.
    "daily_quotes": _build_schema(
        quote_date=_TEXT, open_price=_DOUBLE, close_price=_DOUBLE, volume=_BIGINT
    ),
    "stop_words": _build_schema(word=_TEXT),
    "lemmas": _build_schema(form=_TEXT, lemma=_TEXT),
    "lexicon": _build_schema(word=_TEXT, weight=_INT),
    # Pretrained weights: one vector per unigram or bigram, and one row per hidden unit.
    "encoder_vectors": _build_schema(gram=_TEXT, vector=_NUMBERS),
    "sentiment_network": _build_schema(
        unit_id=_BIGINT, bias=_DOUBLE, in_weights=_NUMBERS, out_weights=_NUMBERS
    ),
}
