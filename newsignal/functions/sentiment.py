"""Sentiment and impact rules over vendor scores and model outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABELS = ("NEGATIVE", "NEUTRAL", "POSITIVE")  # alphabetical = code order 0, 1, 2
IMPACT_CATEGORIES = ("very low", "low", "medium", "high", "very high")
# Alphabetical order of the impact categories, used as training indices.
IMPACT_CATEGORIES_ALPHABETICAL = ("high", "low", "medium", "very high", "very low")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_from_compound(compound: Column | str, cut: float = 0.05) -> Column:
    """POSITIVE above ``cut``, NEGATIVE below ``-cut``, else (and null) NEUTRAL."""
    c = _col(compound)
    return F.when(c > cut, "POSITIVE").when(c < -cut, "NEGATIVE").otherwise("NEUTRAL")


def sign_from_compound(compound: Column | str, cut: float = 0.05) -> Column:
    c = _col(compound)
    return F.when(c > cut, 1).when(c < -cut, -1).otherwise(0).cast("int")


def normalize_label(sentiment: Column | str) -> Column:
    """Trimmed upper-cased label if it is one of the three, else null."""
    s = F.upper(F.trim(_col(sentiment)))
    return F.when(s.isin(*LABELS), s)


def article_label(sentiment: Column | str = "sentiment", compound: Column | str = "compound") -> Column:
    """Vendor label when valid, otherwise the category of ``compound``."""
    return F.coalesce(normalize_label(sentiment), category_from_compound(compound))


def impact_magnitude(compound: Column | str) -> Column:
    """Unsigned strength |compound| * 100 on 0-100."""
    return F.abs(_col(compound)) * 100.0


def impact_category(magnitude: Column | str) -> Column:
    """Right-closed 20-point bins; exactly 0 (or null) gives null."""
    m = _col(magnitude)
    return (
        F.when((m > 0) & (m <= 20), "very low")
        .when((m > 20) & (m <= 40), "low")
        .when((m > 40) & (m <= 60), "medium")
        .when((m > 60) & (m <= 80), "high")
        .when((m > 80) & (m <= 100), "very high")
    )


def sentiment_feature_columns(pos="pos", neg="neg", neu="neu") -> list[Column]:
    p, n, u = _col(pos), _col(neg), _col(neu)
    return [
        (p - n).alias("sentiment_polarity"),
        (p + n).alias("sentiment_magnitude"),
        (p / F.when(n == 0, F.lit(0.001)).otherwise(n)).alias("sentiment_ratio"),
        (F.lit(1.0) - u).alias("sentiment_certainty"),
    ]


def label_code(label: Column | str) -> Column:
    """NEGATIVE 0, NEUTRAL 1, POSITIVE 2; anything else null."""
    l = _col(label)
    return F.when(l == "NEGATIVE", 0).when(l == "NEUTRAL", 1).when(l == "POSITIVE", 2).cast("int")


def impact_index(category: Column | str) -> Column:
    """Alphabetical index of an impact category: high 0 ... very low 4."""
    c = _col(category)
    expr = None
    for i, name in enumerate(IMPACT_CATEGORIES_ALPHABETICAL):
        expr = F.when(c == name, i) if expr is None else expr.when(c == name, i)
    return expr.cast("int")


def clip_impact(score: Column | str) -> Column:
    """Clamp to [0, 100]; null stays null (least/greatest would turn it into 0)."""
    s = _col(score)
    return F.when(s.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(s, F.lit(0.0)), F.lit(100.0)))


def impact_from_probabilities(probs: Column | str) -> Column:
    """Directional impact (P(POSITIVE) - P(NEGATIVE) + 1) * 50 from [neg, neu, pos]."""
    p = _col(probs)
    return (F.element_at(p, 3) - F.element_at(p, 1) + 1.0) * 50.0


def argmax_position(probs: Column | str) -> Column:
    """1-based position of the largest value, first on ties; null for null input."""
    p = _col(probs)
    return F.array_position(p, F.array_max(p)).cast("int")


def label_at(labels, position: Column) -> Column:
    """Label at a 1-based position; null for a null position.

    ``element_at`` over a literal array does not return null for a null index,
    so the guard is explicit.
    """
    return F.when(position.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in labels]), position))


def decode_label(probs: Column | str, labels=LABELS) -> Column:
    """Label at the arg-max position of a probability vector."""
    return label_at(labels, argmax_position(probs))


def recommendation_band(score: Column | str) -> Column:
    s = _col(score)
    return (
        F.when(s.isNull(), "HOLD")
        .when(s > 75, "STRONG BUY")
        .when(s > 60, "BUY")
        .when(s >= 40, "HOLD")
        .when(s >= 25, "SELL")
        .otherwise("STRONG SELL")
    )


def display_badge(mean_sentiment: Column | str) -> Column:
    """Display badge of a 0-1 sentiment score: >= 0.6 positive, <= 0.4 negative."""
    m = _col(mean_sentiment)
    return F.when(m >= 0.6, "positive").when(m <= 0.4, "negative").otherwise("neutral")


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """Round half away from zero on the decimal value of a double (not its binary value)."""
    return F.round(_col(c).cast("decimal(38,12)"), digits).cast("double")
