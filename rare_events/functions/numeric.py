"""Labels, ratios, rounding, binning and deterministic pseudorandom numbers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    exp,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

DECISION_THRESHOLD = 0.5


def binary_label(value: Column, positive_value: object) -> Column:
    """Return 1 if the value equals `positive_value`, otherwise 0 (including for null)."""
    return value.eqNullSafe(positive_value).cast("int")


def predicted_class(probability: Column) -> Column:
    """Return 1 if strictly above the decision threshold, otherwise 0; null for null input."""
    return (probability > DECISION_THRESHOLD).cast("int")


def is_probability(score: Column) -> Column:
    """Return true for scores in [0, 1] and false otherwise, including for null and NaN."""
    return score.isNotNull() & score.between(0.0, 1.0)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 for null input or a zero denominator (precision/recall convention)."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, as NumPy does; `bround` differs at 0.00015."""
    scale = 10.0**decimals
    return rint(value * scale) / scale


def bin_index(value: Column, edges: Sequence[float], inclusive: bool) -> Column:
    """Count the ascending `edges` below the value, including those equal to it if `inclusive`.

    Comparing against each edge avoids the rounding error of multiplying by the bin count.
    """
    is_below = value.__lt__ if inclusive else value.__le__
    bin_expr = when(is_below(edges[0]), 0)
    for index, edge in enumerate(edges[1:], start=1):
        bin_expr = bin_expr.when(is_below(edge), index)
    return bin_expr.otherwise(len(edges))


def seeded_hash(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a seeded 64-bit hash of the keys that is stable across retries and partitionings.

    Different namespaces produce uncorrelated hashes for the same seed.
    """
    return xxhash64(lit(f"{namespace}:{seed}"), *keys)


def seeded_uniform(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Map `seeded_hash` to a uniform value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, namespace, *keys), 11) / float(2**53)
