"""Clean a text column and label its sentiment.

The cleaning rules are defined in ``threadlens.operators.tokens``. Applying them with joins shuffles
every token to reassemble the texts, while a Spark SQL map lookup scans the whole map for each
token. Dictionaries under a size limit are therefore sent to the tasks, where an Arrow UDF applies
the same rules without a shuffle, once per distinct text and token in each batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.sentiment import class_from_lexicon_score
from threadlens.operators import tokens
from threadlens.operators.joins import salted_join
from threadlens.operators.tokens import (
    ARTICLE,
    MAX_TOKEN_LENGTH,
    MIN_TERM_LENGTH,
    MIN_TOKEN_LENGTH,
)
from threadlens.workspace import materialize

MAX_BROADCAST_ENTRIES = 1_000_000

# Fields that can be derived from a text. Sentiment holds the tone score until the final step.
_OUTPUT_FIELD_TYPES = {
    "cleaned": "string",
    "words": "array<string>",
    "terms": "array<string>",
    "tone": "bigint",
    "sentiment": "bigint",
}
_LEXICON_FIELDS = {"tone", "sentiment"}


@dataclass
class TextCleaner:
    """Cleans text with ``stop_words(word)``, ``lemmas(form, lemma)`` and ``lexicon(word, weight)``.

    The lexicon is needed only for tone and sentiment. Above ``max_shipped_entries`` total dictionary
    rows, cleaning falls back from the Arrow UDF to joins, with the same results on batch tables.
    """

    stop_words: DataFrame
    lemmas: DataFrame
    lexicon: DataFrame | None = None
    max_shipped_entries: int = MAX_BROADCAST_ENTRIES

    def annotate(
        self,
        df: DataFrame,
        text: str,
        *,
        cleaned: str | None = None,
        words: str | None = None,
        terms: str | None = None,
        tone: str | None = None,
        sentiment: str | None = None,
    ) -> DataFrame:
        """Add the columns named by the keyword arguments, without dropping or duplicating rows.

        ``words`` are the text's cleaned words, in order, and ``cleaned`` joins them with spaces.
        ``terms`` are the words after a stricter second pass, used by statistics and models.
        ``tone`` is the sum of the words' lexicon weights, and ``sentiment`` is the class given by
        its sign. Null text is treated as empty.
        """
        aliases = dict(
            cleaned=cleaned, words=words, terms=terms, tone=tone, sentiment=sentiment
        )
        return self.annotate_all(
            df, {text: {field: name for field, name in aliases.items() if name}}
        )

    def annotate_all(
        self, df: DataFrame, outputs: Mapping[str, Mapping[str, str]]
    ) -> DataFrame:
        """Annotate text columns in one pass. ``outputs`` maps each to its ``annotate`` keywords."""
        if self.lexicon is None and any(
            _LEXICON_FIELDS & aliases.keys() for aliases in outputs.values()
        ):
            raise ValueError("Labelling sentiment needs a lexicon")
        if self._shipped is None:
            for text, aliases in outputs.items():
                df = self._join_parts(df, text, list(aliases), f"_{text}")
        else:
            udf_cols = {
                f"_{text}": self._parts(text, list(aliases))
                for text, aliases in outputs.items()
            }
            df = df.withColumns(udf_cols)

        columns = {}
        for text, aliases in outputs.items():
            for field, name in aliases.items():
                value = F.col(f"_{text}")[field]
                columns[name] = (
                    class_from_lexicon_score(value) if field == "sentiment" else value
                )
        return df.withColumns(columns).drop(*(f"_{text}" for text in outputs))

    @property
    def works_row_by_row(self) -> bool:
        """Whether a stream can be annotated directly. If not, annotate each micro-batch."""
        return self._shipped is not None

    @cached_property
    def _shipped(self) -> _ArrowRules | None:
        """The in-memory dictionaries, or None if they exceed ``max_shipped_entries``."""
        entries_df = self.stop_words.select(
            "word", F.lit(True).alias("stop")
        ).unionByName(
            self.lemmas.select(F.col("form").alias("word"), "lemma"),
            allowMissingColumns=True,
        )
        if self.lexicon is None:
            entries_df = entries_df.withColumn("weight", F.lit(None).cast("int"))
        else:
            entries_df = entries_df.unionByName(self.lexicon, allowMissingColumns=True)
        entries = entries_df.coalesce(1).limit(self.max_shipped_entries + 1).toArrow()
        return (
            _ArrowRules(entries) if len(entries) <= self.max_shipped_entries else None
        )

    def _parts(self, text: str, fields: Sequence[str]) -> Column:
        """Return a struct of the requested ``fields``, computed with the in-memory dictionaries."""
        rules = self._shipped

        @F.arrow_udf(
            ", ".join(f"{field} {_OUTPUT_FIELD_TYPES[field]}" for field in fields)
        )
        def clean_text(texts: pa.Array) -> pa.Array:
            return rules.apply(texts, fields)

        # Mark the UDF nondeterministic so Spark does not duplicate it in later filters or explodes.
        return clean_text.asNondeterministic()(text)

    def _join_parts(
        self, df: DataFrame, text: str, fields: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add the same struct as ``_parts``, using joins on the tokens of each distinct text."""
        keys = ["_digest"]
        keyed_df = df.withColumn("_digest", F.sha2(F.coalesce(text, F.lit("")), 256))
        lemmas_df = materialize(tokens.deduplicate_lemmas(self.lemmas))
        tokens_df = tokens.tokenize(keyed_df.select(*keys, text).distinct(), keys, text)
        words_df = materialize(
            tokens.to_words(tokens_df.drop("token"), self.stop_words, lemmas_df)
        )

        lookup_df = tokens.collect_words(words_df, keys, "_words")
        if "terms" in fields:
            terms_df = tokens.to_terms(words_df, self.stop_words, lemmas_df)
            lookup_df = lookup_df.join(
                tokens.collect_words(terms_df, keys, "_terms"), keys, "left"
            )
        if _LEXICON_FIELDS.intersection(fields):
            tones_df = tokens.sum_lexicon_weights(
                words_df, keys, self.lexicon
            ).withColumnRenamed("tone", "_tone")
            lookup_df = lookup_df.join(tones_df, keys, "left")
        field_exprs = {
            "cleaned": F.concat_ws(" ", "_words"),
            "words": F.coalesce("_words", F.array()),
            "terms": F.coalesce("_terms", F.array()),
            **dict.fromkeys(_LEXICON_FIELDS, F.coalesce("_tone", F.lit(0))),
        }
        joined_df = salted_join(
            keyed_df, materialize(lookup_df), keys, spread_by=df.columns, how="left"
        )
        struct = F.struct(*(field_exprs[field].alias(field) for field in fields))
        return joined_df.select(*df.columns, struct.alias(output_col))


class _ArrowRules:
    """Applies the cleaning rules to Arrow arrays, representing dropped tokens as null."""

    def __init__(self, entries: pa.Table) -> None:
        def select_non_null(column: str) -> pa.Table:
            return entries.select(["word", column]).drop_null().combine_chunks()

        self._stop_words = select_non_null("stop")["word"]
        # Lookups return the first match, so a form with several lemmas gets the one that sorts first.
        self._lemmas = select_non_null("lemma").sort_by("lemma")
        self._lexicon = select_non_null("weight")

    def apply(self, column: pa.Array, fields: Sequence[str]) -> pa.StructArray:
        texts = column.cast(pa.string()).fill_null("").dictionary_encode()
        # Mask four control characters that Arrow would split on although they are not whitespace.
        masked = pc.replace_substring_regex(texts.dictionary, "[\x1c-\x1f]", "\x01")
        token_lists = pc.utf8_split_whitespace(masked)
        encoded_tokens = token_lists.flatten().dictionary_encode()
        token_ids = encoded_tokens.indices.to_numpy()
        text_offsets = token_lists.offsets.to_numpy()
        words = self._to_words(encoded_tokens.dictionary)

        def cumsum_at_offsets(token_values: pa.Array) -> np.ndarray:
            values = token_values.to_numpy(zero_copy_only=False)[token_ids]
            return np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[
                text_offsets
            ]

        def collect_by_text(token_values: pa.Array) -> pa.ListArray:
            offsets = cumsum_at_offsets(token_values.is_valid()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, token_values.take(token_ids).drop_null()
            )

        weights = _look_up(words, self._lexicon).fill_null(0)
        builders = {
            "cleaned": lambda: pc.binary_join(collect_by_text(words), " "),
            "words": lambda: collect_by_text(words),
            "terms": lambda: collect_by_text(self._to_terms(words)),
            **dict.fromkeys(
                _LEXICON_FIELDS, lambda: pa.array(np.diff(cumsum_at_offsets(weights)))
            ),
        }
        text_results = pa.StructArray.from_arrays(
            [builders[field]() for field in fields], fields
        )
        return text_results.take(texts.indices)

    def _to_words(self, raw_tokens: pa.Array) -> pa.Array:
        trimmed = pc.replace_substring_regex(
            raw_tokens, r"^[^\pL\p{Nd}]+|[^\pL\p{Nd}]+$", ""
        )
        length = pc.utf8_length(trimmed).to_numpy()
        valid_tokens = _null_unless(
            trimmed, (length >= MIN_TOKEN_LENGTH) & (length <= MAX_TOKEN_LENGTH)
        )
        lemmas = self._unstopped(
            self._lemmatized(self._unstopped(pc.utf8_lower(valid_tokens)))
        )
        letters = pc.replace_substring_regex(lemmas, r"\PL+", "")
        return _null_unless(letters, pc.not_equal(letters, ""))

    def _to_terms(self, words: pa.Array) -> pa.Array:
        has_min_length = pc.greater_equal(pc.utf8_length(words), MIN_TERM_LENGTH)
        valid_words = _null_unless(
            words, pc.and_(has_min_length, pc.not_equal(words, ARTICLE))
        )
        return self._unstopped(self._lemmatized(valid_words))

    def _lemmatized(self, words: pa.Array) -> pa.Array:
        return pc.coalesce(_look_up(words, self._lemmas).cast(words.type), words)

    def _unstopped(self, words: pa.Array) -> pa.Array:
        return _null_unless(words, pc.invert(pc.is_in(words, self._stop_words)))


def _null_unless(values: pa.Array, condition: pa.Array | np.ndarray) -> pa.Array:
    return pc.if_else(condition, values, None)


def _look_up(words: pa.Array, dictionary: pa.Table) -> pa.Array:
    keys, values = dictionary.columns
    return values.take(pc.index_in(words, keys)).combine_chunks()
