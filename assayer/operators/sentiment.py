"""Lexicon-based sentiment scoring for short texts.

Each word is exploded together with its preceding words and joined to the lexicon, so context rules
need no window function or sort. Pass the lexicon through `broadcast_if_small`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    signum,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from assayer.functions.columns import columns_by_name, clip_to_range, named
from assayer.functions.text import tokenize_strip_punctuation, words

_POLARITY_NEGATION_FACTOR = -0.5

# Weights for the VADER valence rules (Hutto and Gilbert, 2014).
_ALL_CAPS_BOOST = 0.733
_BOOST_BY_DISTANCE = (1.0, 0.95, 0.9)
_VALENCE_NEGATION_FACTOR = -0.74
_BEFORE_BUT, _AFTER_BUT = 0.5, 1.5
_EXCLAMATION_GAIN, _MOST_EXCLAMATIONS = 0.292, 4
_COMPOUND_NORMALIZATION_ALPHA = 15
_ZERO_TOLERANCE = 1e-9


def _join_lexicon(
    df: DataFrame, word: Column, lexicon: DataFrame, output_col: str
) -> DataFrame:
    """Add the lexicon entry for `word` as the struct column `output_col`, or null if there is no match."""
    entries = lexicon.select(
        col("word").alias("_listed"), struct("*").alias(output_col)
    )
    return df.join(entries, word == col("_listed"), "left").drop("_listed")


def _explode_with_preceding_words(
    texts: DataFrame, keep_cols: Sequence[str], reach: int
) -> DataFrame:
    """Explode `_words`, with each word's position in `_place` and the word `n` positions earlier in `_word_n`."""
    exploded = texts.select("*", posexplode_outer("_words").alias("_place", "_word_0"))
    preceding_words = [
        get("_words", col("_place") - offset).alias(f"_word_{offset}")
        for offset in range(1, reach + 1)
    ]
    return exploded.select(
        *columns_by_name(keep_cols), "_place", "_word_0", *preceding_words
    )


def sentiment_label(polarity: Column) -> Column:
    """Label a polarity as 'Negative' (below 0), 'Neutral' (0) or 'Positive' (above 0)."""
    return (
        when(polarity < 0, "Negative")
        .when(polarity == 0, "Neutral")
        .when(polarity > 0, "Positive")
    )


def polarity_scores(
    texts: DataFrame,
    keys: Sequence[str],
    text: str,
    lexicon: DataFrame,
    keep_text: bool = False,
) -> DataFrame:
    """Compute `hits`, mean `polarity` and `subjectivity`, and `sentiment` for each text identified by `keys`.

    A hit is a word with a polarity in the lexicon. A preceding intensifier scales both values, and a negation
    before the word or its intensifier halves the polarity and flips its sign. Null text gives null scores.
    With `keep_text`, the text is kept on the row of its first word, which avoids a join back to the input.
    """
    tokenized = texts.withColumns(
        {"_has_text": named(text).isNotNull(), "_words": words(named(text))}
    )
    tokens = _join_lexicon(
        _explode_with_preceding_words(tokenized, [*keys, text, "_has_text"], reach=2),
        col("_word_0"),
        lexicon,
        "_own",
    )
    is_hit = col("_own.polarity").isNotNull()
    is_first = coalesce("_place", lit(0)) == 0
    tokens = tokens.filter(is_hit | is_first).withColumn(
        text, when(is_first, named(text))
    )
    tokens = _join_lexicon(tokens, when(is_hit, col("_word_1")), lexicon, "_previous")
    intensity = col("_previous.intensity")
    tokens = _join_lexicon(
        tokens,
        when(intensity.isNotNull(), col("_word_2")),
        lexicon,
        "_before_intensifier",
    )

    scale = coalesce(intensity, lit(1.0))
    is_negated = col("_previous.is_negation") | col("_before_intensifier.is_negation")
    polarity = clip_to_range(col("_own.polarity") * scale, -1.0, 1.0) * when(
        is_negated, _POLARITY_NEGATION_FACTOR
    ).otherwise(1.0)
    subjectivity = when(
        is_hit, clip_to_range(coalesce("_own.subjectivity", lit(0.0)) * scale, 0.0, 1.0)
    )
    # Keeping the text forces a sort-based aggregation, so derive the flag from the text to keep rows narrow.
    has_text = named(text).isNotNull() if keep_text else col("_has_text")
    default_score = when(bool_or(has_text), 0.0)
    scores = tokens.groupBy(*columns_by_name(keys)).agg(
        count("_own.polarity").cast("int").alias("hits"),
        coalesce(avg(polarity), default_score).alias("polarity"),
        coalesce(avg(subjectivity), default_score).alias("subjectivity"),
        *[F.max(named(text)).alias(text)] * keep_text,
    )
    return scores.withColumn("sentiment", sentiment_label(col("polarity")))


def _sign(value: Column) -> Column:
    return when(F.abs(value) >= _ZERO_TOLERANCE, signum(value)).otherwise(0.0)


def _token_valences(
    texts: DataFrame, keys: Sequence[str], text: Column, lexicon: DataFrame
) -> DataFrame:
    """Apply all valence rules and return one `_score` per token. A text with no tokens gets one null score."""
    lowercase_pattern = r"\p{Ll}"
    tokenized = texts.filter(text.isNotNull()).select(
        *columns_by_name(keys),
        text.rlike(lowercase_pattern).alias("_mixed_case"),
        (
            _EXCLAMATION_GAIN
            * least(regexp_count(text, lit("!")), lit(_MOST_EXCLAMATIONS))
        ).alias("_emphasis"),
        tokenize_strip_punctuation(text).alias("_words"),
    )
    tokenized = tokenized.withColumn(
        "_but", array_position(transform("_words", lower), "but") - 1
    )
    tokens = _explode_with_preceding_words(
        tokenized, [*keys, "_mixed_case", "_emphasis", "_but"], len(_BOOST_BY_DISTANCE)
    )
    tokens = _join_lexicon(tokens, lower("_word_0"), lexicon, "_own")

    valence = col("_own.valence")
    has_caps_emphasis = col("_mixed_case") & ~col("_word_0").rlike(lowercase_pattern)
    magnitude = F.abs(valence) + when(has_caps_emphasis, _ALL_CAPS_BOOST).otherwise(0.0)
    factor = when(col("_but") < 0, 1.0).when(col("_place") < col("_but"), _BEFORE_BUT)
    factor = factor.when(col("_place") > col("_but"), _AFTER_BUT).otherwise(1.0)
    for offset, weight in enumerate(_BOOST_BY_DISTANCE, start=1):
        tokens = _join_lexicon(
            tokens,
            when(valence != 0, lower(f"_word_{offset}")),
            lexicon,
            f"_back_{offset}",
        )
        magnitude += weight * coalesce(f"_back_{offset}.boost", lit(0.0))
        factor *= when(
            col(f"_back_{offset}.is_negation"), _VALENCE_NEGATION_FACTOR
        ).otherwise(1.0)
    score = when(valence != 0, signum(valence) * magnitude * factor).when(
        col("_place").isNotNull(), 0.0
    )
    return tokens.select(*columns_by_name(keys), "_emphasis", score.alias("_score"))


def valence_scores(
    texts: DataFrame, keys: Sequence[str], text: str, lexicon: DataFrame
) -> DataFrame:
    """Compute a `compound` score in [-1, 1] and `positive`, `neutral` and `negative` percentages per non-null text.

    Word valences are adjusted for all caps, boosters and negations in the preceding three words, and position
    relative to the first 'but'. Exclamation marks amplify the dominant sentiment.
    """
    score = col("_score")
    emphasis = col("_emphasis")
    sums = (
        _token_valences(texts, keys, named(text), lexicon)
        .groupBy(*columns_by_name(keys))
        .agg(
            F.max(emphasis).alias("_emphasis"),
            coalesce(F.sum(score), lit(0.0)).alias("_sum"),
            F.sum(when(_sign(score) > 0, 1 + score).otherwise(0.0)).alias("_positive"),
            F.sum(when(_sign(score) < 0, 1 - score).otherwise(0.0)).alias("_negative"),
            count_if(F.abs(score) < _ZERO_TOLERANCE).alias("_neutral"),
        )
    )
    total = _sign(col("_sum")) * (F.abs("_sum") + emphasis)
    dominant_sign = _sign(col("_positive") - col("_negative"))
    label_totals = {
        "positive": col("_positive") + when(dominant_sign > 0, emphasis).otherwise(0.0),
        "neutral": col("_neutral"),
        "negative": col("_negative") + when(dominant_sign < 0, emphasis).otherwise(0.0),
    }
    percentages = [
        coalesce(
            try_divide(100.0 * label_total, sum(label_totals.values())), lit(0.0)
        ).alias(label)
        for label, label_total in label_totals.items()
    ]
    compound = total / sqrt(total * total + _COMPOUND_NORMALIZATION_ALPHA)
    return sums.select(*columns_by_name(keys), compound.alias("compound"), *percentages)
