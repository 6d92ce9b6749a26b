"""The three sentiment classes, and expressions for lexicon scores and class probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.functions.numbers import argmax

# Class indexes and probability vectors follow this order.
CLASSES = ("negative", "neutral", "positive")


def class_from_lexicon_score(score: Column) -> Column:
    """Classify a sum of lexicon weights by its sign. Zero and null are neutral."""
    return (
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )


def class_index(label: Column) -> Column:
    """Return the zero-based index of ``label`` in ``CLASSES``, or null for an unknown label."""
    return (
        F.nullif(F.array_position(F.lit(list(CLASSES)), label), F.lit(0)).cast("int")
        - 1
    )


def predicted_class(probs: Column) -> Column:
    """Return the class with the highest probability, choosing the first on ties."""
    return F.get(F.lit(list(CLASSES)), argmax(probs))


def is_valid_probability_vector(probs: Column) -> Column:
    """Check whether an array has one value in [0, 1] per class. Values need not sum to 1."""
    is_valid = F.size(probs) == len(CLASSES)
    for index in range(len(CLASSES)):
        is_valid &= F.get(probs, index).between(0, 1)
    return F.coalesce(is_valid, F.lit(False))
