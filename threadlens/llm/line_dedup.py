"""Remove near-duplicate lines using an exact set-similarity join.

Each line is treated as a set of words. With words sorted by ascending frequency, two similar lines
must share a word in their short prefixes (prefix filtering). Candidate pairs are pruned by the
length and positional filters (Xiao et al., 2008) and a bitmap filter (Sandes et al., 2017), none
of which produce false negatives. The remaining pairs are verified against the actual words.

The implementation uses only built-in Spark SQL. To avoid generating every pair in a large group of
similar lines, identical sets are deduplicated first, the self-join over all lines is a semi-join,
and a line is not probed further once an earlier match is confirmed. Joins on very frequent words
are salted to mitigate skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import (
    broadcast_if_small,
    floor_div,
    select_id_and_text,
    nest_columns,
    salted_lookup_join,
    stored,
    unnest_columns,
)
from threadlens.operators.joins import ROWS_PER_SALT, lookup_join, salted_join
from threadlens.operators.rows import union_projections
from threadlens.session import default_settings
from threadlens.workspace import scratch_scope

# Word frequencies are tracked in 2**bits hashed counters. Larger corpora use more bits.
MIN_COUNTER_BITS, MAX_COUNTER_BITS = 14, 20
FREQUENCY_BINS_PER_DOUBLING = 16

_HASH_BITS, _REST_BITS = 53, 32
_BITMAP_COLUMNS = ("low_bits", "high_bits")
_POSTING_COLUMNS = ("id", "extent", *_BITMAP_COLUMNS)
_SMALL_LINE_COUNT = 16


def remove_similar_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    count_as: str = "removed_lines",
    lines_per_task: int = ROWS_PER_SALT,
) -> DataFrame:
    """Drop each line whose Jaccard similarity to an earlier line is at least ``similarity``.

    Lines are split on line feeds. Words are split on spaces, tabs and carriage returns, preserving
    case and punctuation. Lines are ordered by document id, then line number, and an earlier line
    counts as a match even if it is itself removed. Lines without words are kept. ``text`` is
    rewritten and the number of removed lines is added as ``count_as``. ``lines_per_task`` roughly
    caps how many lines that share a word are compared in one task; it only affects performance.

    Returns one row per input row, with an empty text if all its lines are removed. Rows with a null
    id or a null or empty text pass through unchanged. Rows with the same id are treated as one
    document and get the same result. An existing ``count_as`` column is overwritten and all other
    columns are preserved.
    """
    similar = find_similar_lines(docs, similarity, lines_per_task)
    removed = similar.groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))
    removed = broadcast_if_small(removed, counted=similar)
    rows = nest_columns(docs, doc_id=F.col("doc_id")).join(removed, "doc_id", "left")
    rows = rows.withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
    )

    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    rewritten = F.array_join(
        F.transform(kept_indices, lambda index: F.get("lines", index)), "\n"
    )
    projection = {
        "text": F.coalesce(rewritten, "row.text"),
        "count": F.coalesce(F.array_size("removed"), F.lit(0)),
    }
    # With a plain projection, a downstream filter would re-split the text once per line.
    rows = union_projections(rows, ["row"], [projection])
    return unnest_columns(rows, text=F.col("text"), **{count_as: F.col("count")})


def find_similar_lines(
    docs: DataFrame, similarity: float = 0.8, lines_per_task: int = ROWS_PER_SALT
) -> DataFrame:
    """Return ``doc_id`` and 0-based ``line_no`` for each line ``remove_similar_lines`` drops."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {similarity}"
        )
    threshold = Fraction(similarity).limit_denominator(10_000)
    texts = select_id_and_text(docs).dropna()
    counter_bits = min(
        max(docs.count().bit_length() - 2, MIN_COUNTER_BITS), MAX_COUNTER_BITS
    )
    with scratch_scope() as keep:
        signatures = stored(
            _build_line_signatures(_explode_lines(texts), threshold, counter_bits)
        )
        duplicates = stored(_find_exact_duplicates(signatures).hint("rebalance"))
        distinct = signatures.join(
            broadcast_if_small(duplicates.select("id")), "id", "left_anti"
        )
        # The filter arithmetic cannot overflow, and ANSI overflow checks would slow it by a third.
        with default_settings(docs.sparkSession, {"spark.sql.ansi.enabled": "false"}):
            candidates = stored(
                _find_candidate_postings(distinct, threshold, lines_per_task)
            )

        ids = broadcast_if_small(stored(candidates.select("id").distinct()))
        locations = stored(
            signatures.join(ids, "id", "left_semi")
            .select("id", "place")
            .hint("rebalance")
        )
        matcher = _CandidateMatcher(
            stored(_fetch_lines(locations, texts)), threshold, lines_per_task
        )
        matched = matcher.with_earlier_match(
            candidates.join(broadcast_if_small(locations), "id")
        )
        to_remove = (
            duplicates.filter("is_later").select("place").union(matched.select("place"))
        )
        return keep(stored(to_remove.select("place.*")))


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` and its ``place``, with separators normalised to spaces."""
    text = F.col("text")
    replaced = F.replace(
        F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    cleaned = F.when(text.contains("\t") | text.contains("\r"), replaced).otherwise(
        text
    )
    lines = texts.select(
        "doc_id", F.posexplode(F.split(cleaned, "\n")).alias("line_no", "line")
    )
    location = F.struct("doc_id", "line_no").alias("place")
    return lines.filter(F.ltrim("line") != "").select(location, "line")


def _frequency_bin(count: Column) -> Column:
    """Return the log-scale bin of a word count, shifted into a token's leading bits."""
    return F.shiftleft(
        F.floor(F.log2(count + 1) * FREQUENCY_BINS_PER_DOUBLING), _HASH_BITS
    )


def _counter_index(word: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(word), 64 - bits)


def _frequency_bin_masks(lines: DataFrame, bits: int) -> Column:
    """Build per-counter XOR masks that replace a hash's leading bits with its frequency bin."""
    words = lines.select(F.explode(F.split("line", " ")).alias("word"))
    counts = words.groupBy(_counter_index(F.col("word"), bits).alias("id")).count()
    zero_counts = lines.sparkSession.range(1 << bits).withColumn("count", F.lit(0))
    leading_bits = F.shiftleft("id", 64 - bits).bitwiseAND(-1 << _HASH_BITS)
    mask = _frequency_bin(F.sum("count")).bitwiseXOR(leading_bits).alias("mask")
    masks = counts.unionByName(zero_counts).groupBy("id").agg(mask)
    sorted_masks = F.sort_array(F.collect_list(F.struct("id", "mask")))["mask"]
    return stored(masks.agg(sorted_masks.alias("masks"))).scalar()


def _build_line_signatures(
    lines: DataFrame, threshold: Fraction, counter_bits: int
) -> DataFrame:
    """Return each line's ``place``, a generated ``id`` and the columns used by the filters.

    The ``id`` is only stable once the result is materialised. Each word is encoded as a token, its
    frequency bin followed by its hash, so rare words sort first.
    """

    def encode_word(word: Column, masks: Column) -> Column:
        # Spark only uses a primitive sort if the array's element type is non-nullable.
        mask = F.coalesce(masks[_counter_index(word, counter_bits)], F.lit(0))
        return F.xxhash64(word).bitwiseXOR(mask)

    masks = _frequency_bin_masks(lines, counter_bits)
    tokens = F.transform(
        F.split("line", " "), lambda word: encode_word(word, F.col("masks"))
    )
    tokens = F.sort_array(
        F.array_remove(F.array_distinct(tokens), encode_word(F.lit(""), masks))
    )
    tokenized = lines.withColumn("masks", masks).select("place", tokens.alias("tokens"))

    size, (numer, denom) = F.size("tokens").cast("long"), threshold.as_integer_ratio()
    max_unmatched = floor_div(size * (denom - numer), denom)
    return tokenized.select(
        "place",
        F.monotonically_increasing_id().alias("id"),
        F.xxhash64("tokens").alias("fingerprint"),
        size.alias("size"),
        *(_bitmap(half).alias(name) for half, name in enumerate(_BITMAP_COLUMNS)),
        F.slice("tokens", 1, max_unmatched.cast("int") + 1).alias("prefix"),
    )


def _bitmap(half: int) -> Column:
    """Compute the low (0) or high (1) half of a 128-bit bitmap where each token flips one bit."""
    mask_exprs = (
        f"shiftleft({int(bit // 64 == half)}L, {bit % 64})" for bit in range(128)
    )
    bit_masks = F.expr(f"array({', '.join(mask_exprs)})")

    def flip_bit(acc: Column, token: Column) -> Column:
        return acc.bitwiseXOR(bit_masks[token.bitwiseAND(127)])

    return F.aggregate("tokens", F.lit(0).cast("long"), flip_bit)


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return all but the first line of each group with identical word sets.

    ``is_later`` is false for copies of the first line that come from duplicate input rows.
    """
    duplicate_keys = stored(
        signatures.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    duplicates = lookup_join(signatures, duplicate_keys, "fingerprint", ["id"])
    first = F.min(F.struct("place", "id", "low_bits")).alias("first")
    first_occurrences = duplicates.groupBy("fingerprint").agg(
        first, F.count("*").alias("count")
    )
    rows = lookup_join(signatures, stored(first_occurrences), "fingerprint", ["id"])
    rows = rows.filter("id <> first.id AND low_bits = first.low_bits")
    return rows.select(
        "id", "place", (F.col("place") > F.col("first.place")).alias("is_later")
    )


def _set_size(side: str) -> Column:
    return F.shiftright(f"{side}.extent", _REST_BITS)


def _may_match(threshold: Fraction) -> Column:
    """Check whether postings ``x`` and ``y`` can be the first shared token of two similar lines."""
    numer, denom = threshold.as_integer_ratio()
    total_size = _set_size("x") + _set_size("y")
    suffix_sizes = (
        F.col(f"{side}.extent").bitwiseAND((1 << _REST_BITS) - 1) for side in "xy"
    )
    hamming = sum(
        F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}")))
        for c in _BITMAP_COLUMNS
    )
    length_filter = (denom + numer) * F.least(
        _set_size("x"), _set_size("y")
    ) >= numer * total_size
    positional_filter = (denom + numer) * F.least(*suffix_sizes) >= numer * total_size
    bitmap_filter = (denom + numer) * hamming <= (denom - numer) * total_size
    return bitmap_filter & length_filter & positional_filter


def _find_candidate_postings(
    signatures: DataFrame, threshold: Fraction, lines_per_task: int
) -> DataFrame:
    """Return postings that may match another line, using a semi-join to stop at the first match.

    A posting is one ``token`` of a line's prefix. Its ``extent`` packs the line's set size and the
    number of tokens from this position onward. Postings of a word too frequent for one task are all
    treated as candidates: their join key is salted with the line id, so each matches only itself.
    """
    token, size = F.col("token"), F.col("size")
    min_hot_token = _frequency_bin(F.lit(lines_per_task))
    salt = F.col("id").bitwiseAND((1 << _HASH_BITS) - 1)
    toggle_salt = F.when(token >= min_hot_token, token.bitwiseXOR(salt)).otherwise(
        token
    )
    extent = F.shiftleft(size, _REST_BITS) + size - F.col("position")
    exploded = signatures.select("*", F.posexplode("prefix").alias("position", "token"))
    exploded = exploded.withColumns({"token": toggle_salt, "extent": extent})
    # Non-nullable columns need no null filters, so both sides get one plan and reuse the shuffle.
    postings = exploded.select(
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("token", *_POSTING_COLUMNS))
    )

    is_candidate = _may_match(threshold) & (F.col("x.id") != F.col("y.id"))
    condition = (F.col("x.token") == F.col("y.token")) & (
        is_candidate | (F.col("x.token") >= min_hot_token)
    )
    candidates = postings.alias("x").join(postings.alias("y"), condition, "left_semi")
    return candidates.withColumn("token", toggle_salt).hint("rebalance", "id")


def _fetch_lines(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the ``line`` for each ``id`` by its ``place`` in the source texts."""
    source_docs = texts.join(
        broadcast_if_small(locations.select("place.doc_id")), "doc_id", "left_semi"
    )
    return (
        _explode_lines(source_docs)
        .join(broadcast_if_small(locations), "place")
        .select("id", "line")
    )


@dataclass(frozen=True)
class _CandidateMatcher:
    """Finds and verifies matches among candidate lines, whose text is stored in ``lines``."""

    lines: DataFrame
    threshold: Fraction
    lines_per_task: int

    def with_earlier_match(self, postings: DataFrame) -> DataFrame:
        """Return the ``id`` and ``place`` of each line that is similar to an earlier one.

        Lines sharing a hot token are first compared only with the earliest of them, which resolves
        most of a large group. Unmatched lines are then compared with every earlier candidate.
        """
        posting = F.struct("place", *_POSTING_COLUMNS)
        hot_keys = stored(
            postings.groupBy("token").count().filter(F.col("count") > _SMALL_LINE_COUNT)
        )

        def find_matches(large: DataFrame, side: str, small: DataFrame) -> DataFrame:
            rows = large.select("token", posting.alias(side))
            pairs = salted_join(
                rows, small, ["token"], [side], "inner", hot_keys, self.lines_per_task
            )
            return self._verified(
                pairs.filter(_may_match(self.threshold)).filter("y.place < x.place")
            )

        skewed = lookup_join(postings, hot_keys, "token", ["id"])
        matched = find_matches(
            skewed, "x", skewed.groupBy("token").agg(F.min(posting).alias("y"))
        )
        unmatched = postings.join(broadcast_if_small(matched), "id", "left_anti")
        return matched.union(
            find_matches(postings, "y", unmatched.select("token", posting.alias("x")))
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return each line ``x`` whose exact similarity to some ``y`` meets the threshold."""
        total_size = (_set_size("x") + _set_size("y")).alias("sizes")
        pairs = candidates.select(
            "x.id", "x.place", F.col("y.id").alias("earlier"), total_size
        )
        pairs = stored(pairs.distinct())
        earlier = self.lines.toDF("earlier", "earlier_line")
        counts = pairs.groupBy("earlier").count()
        pairs = salted_lookup_join(
            pairs.join(self.lines, "id"), earlier, "earlier", "id", counts
        )

        intersection = F.array_intersect(
            F.split("line", " "), F.split("earlier_line", " ")
        )
        overlap = F.size(F.array_remove(intersection, "")).cast("long")
        numer, denom = self.threshold.as_integer_ratio()
        similar = pairs.filter((denom + numer) * overlap >= numer * F.col("sizes"))
        return stored(similar.select("id", "place").distinct())
