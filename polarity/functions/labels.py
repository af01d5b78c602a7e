"""Five-point ratings collapsed to the three trained classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names by class id.
LABEL_NAMES = ["Negative", "Neutral", "Positive"]
N_CLASSES = 3


def collapse(rating: Column) -> Column:
    """0 for ratings 0, 1 and anything outside 0-4; 1 for 2; 2 for 3 and 4.

    A null rating gives a null label.
    """
    return (F.when(rating.isNull(), F.lit(None).cast("int"))
            .when(rating == 2, F.lit(1))
            .when(rating.isin(3, 4), F.lit(2))
            .otherwise(F.lit(0)))


def label_name(label: Column) -> Column:
    """'Negative', 'Neutral' or 'Positive'; null for a null label."""
    names = F.array(*[F.lit(n) for n in LABEL_NAMES])
    return F.when(label.between(0, N_CLASSES - 1), F.element_at(names, label + 1))


def class_ids(n_classes: int = N_CLASSES) -> list[int]:
    return list(range(n_classes))
