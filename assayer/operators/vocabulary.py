"""Word statistics of a corpus: stems, word-cloud weights and collocations.

`stop_words` is a table with a `word` column; pass it through `broadcast_if_small`. Occurrences are counted
before anything is stemmed, ranked or shuffled, so a very common word costs no more than a rare one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    left,
    length,
    lit,
    log,
    posexplode_outer,
    try_divide,
    when,
)

from assayer.functions.columns import columns_by_name, named
from assayer.functions.stemming import stem
from assayer.functions.text import tokenize_lowercase, words
from assayer.operators.joins import salted_join, with_group_aggregates
from assayer.operators.ordering import top_k
from assayer.workspace import materialize

MOST_LISTED_WORDS = 10_000
MOST_COMMON_TERMS = 10_000


def _count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns_by_name(keys)).agg(count("*").alias("occurrences"))


def _sum_occurrences(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*columns_by_name(keys)).agg(
        F.sum("occurrences").alias("occurrences")
    )


def _collect_if_small(stop_words: DataFrame) -> DataFrame | list[str]:
    """Collect the stop words to a list if the table is small, as `isin` uses less task memory than a join."""
    rows = stop_words.select("word").dropna().limit(MOST_LISTED_WORDS + 1).collect()
    return [word for (word,) in rows] if len(rows) <= MOST_LISTED_WORDS else stop_words


def _remove_stop_words(
    df: DataFrame, column: str, stop_words: DataFrame | list[str]
) -> DataFrame:
    if isinstance(stop_words, list):
        return df.filter(~col(column).isin(stop_words))
    return df.join(stop_words.select(col("word").alias(column)), column, "left_anti")


def stem_vocabulary(texts: DataFrame, text: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct `token` with its `stem` and number of `occurrences`."""
    counts = _count(
        texts.select(
            *columns_by_name(by),
            explode(tokenize_lowercase(named(text))).alias("token"),
        ),
        [*by, "token"],
    )
    return counts.select(
        *columns_by_name(by), "token", stem(col("token")).alias("stem"), "occurrences"
    )


def top_stems(
    texts: DataFrame,
    text: str,
    stop_words: DataFrame,
    k: int = 20,
    by: Sequence[str] = (),
    stop_by: str = "stem",
) -> DataFrame:
    """Return the `k` most frequent stems, excluding stop words.

    With `stop_by="token"`, stop words are matched against unstemmed tokens, which also removes 'very' (stem 'veri').
    """
    stems = _sum_occurrences(
        _remove_stop_words(stem_vocabulary(texts, text, by), stop_by, stop_words),
        [*by, "stem"],
    )
    ranked = top_k(stems, k, [desc("occurrences"), col("stem")], by)
    return ranked.select(*columns_by_name(by), "rank", "stem", "occurrences")


def compare_stems(
    texts: DataFrame, text: str, stop_words: DataFrame, by: str, groups: Sequence[str]
) -> DataFrame:
    """Compute `<group>_occurrences` and `<group>_share` per stem for the `groups` in `by`, excluding stop words.

    `lift` is the first group's share divided by the last group's. Division by zero gives a null share or lift.
    """
    stems = _remove_stop_words(stem_vocabulary(texts, text, [by]), "stem", stop_words)
    count_exprs = {
        f"{group}_occurrences": when(named(by) == group, col("occurrences")).otherwise(
            0
        )
        for group in groups
    }
    stem_counts = materialize(
        stems.groupBy("stem").agg(
            *[F.sum(expr).alias(name) for name, expr in count_exprs.items()]
        )
    )
    totals = stem_counts.agg(*map(F.sum, columns_by_name(count_exprs))).first()
    shares = [
        try_divide(named(name), lit(total or 0))
        for name, total in zip(count_exprs, totals, strict=True)
    ]
    share_cols = [
        share.alias(f"{group}_share")
        for group, share in zip(groups, shares, strict=True)
    ]
    return stem_counts.select(
        "*", *share_cols, try_divide(shares[0], shares[-1]).alias("lift")
    )


def _normalize_and_filter_terms(
    df: DataFrame, columns: Sequence[str], stop_words: DataFrame | list[str]
) -> DataFrame:
    """Strip possessive suffixes, then drop rows with stop words, numbers or single characters."""
    for column in columns:
        word = col(column)
        df = df.withColumn(
            column,
            when(word.endswith("'s"), left(word, length(word) - 2)).otherwise(word),
        )
        df = _remove_stop_words(df, column, stop_words).filter(
            (length(word) >= 2) & word.rlike(r"\P{Nd}")
        )
    return df


def term_weights(
    texts: DataFrame,
    text: str,
    stop_words: DataFrame,
    k: int = 200,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the `k` most frequent terms, with `weight` as each term's count divided by the highest count."""
    counts = _count(
        texts.select(*columns_by_name(by), explode(words(named(text))).alias("term")),
        [*by, "term"],
    )
    # Materialize the counts so Spark cannot push the filters below the aggregation.
    terms = _sum_occurrences(
        _normalize_and_filter_terms(materialize(counts), ["term"], stop_words),
        [*by, "term"],
    )
    ranked = top_k(terms, k, [desc("occurrences"), col("term")], by)
    weight = col("occurrences") / F.max("occurrences").over(
        Window.partitionBy(*columns_by_name(by))
    )
    return ranked.select(
        *columns_by_name(by), "rank", "term", "occurrences", weight.alias("weight")
    )


def _log_likelihood_term(
    observed: Column, row_total: Column, column_total: Column, total: Column
) -> Column:
    return when(
        observed > 0, observed * log(observed / row_total * total / column_total)
    ).otherwise(0.0)


def _filter_associated_pairs(
    marginals: DataFrame, first: Column, second: Column, threshold: float
) -> DataFrame:
    """Keep pairs that occur more often than expected under independence, with a likelihood ratio above `threshold`."""
    pair_count = col("occurrences")
    total = col("total")
    ratio = 2 * (
        _log_likelihood_term(pair_count, first, second, total)
        + _log_likelihood_term(first - pair_count, first, total - second, total)
        + _log_likelihood_term(second - pair_count, total - first, second, total)
        + _log_likelihood_term(
            total - first - second + pair_count, total - first, total - second, total
        )
    )
    scored = marginals.filter(pair_count / first > second / total).withColumn(
        "likelihood_ratio", ratio
    )
    return scored.filter(col("likelihood_ratio") > threshold)


def _find_candidate_pairs(
    pairs: DataFrame,
    totals: Mapping[str, DataFrame],
    by: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return the pairs whose likelihood ratio could exceed `threshold`, with their group's `total`.

    A pair's ratio only decreases as its terms become more frequent. Using exact totals for frequent terms
    and the minimum possible total (the pair's own count) for all others therefore gives an upper bound.
    """
    (total_pair_count,) = pairs.agg(F.sum("occurrences")).first()
    marginals = with_group_aggregates(pairs, by, total=F.sum("occurrences"))
    for term_col, counts in totals.items():
        # At most MOST_COMMON_TERMS terms can exceed this share of all pairs, which bounds the broadcast size.
        frequent_terms = counts.filter(
            col(f"{term_col}_total") > (total_pair_count or 0) / MOST_COMMON_TERMS
        )
        marginals = marginals.join(broadcast(frequent_terms), [*by, term_col], "left")
    first_total, second_total = (
        coalesce(f"{term_col}_total", "occurrences") for term_col in totals
    )
    return _filter_associated_pairs(
        marginals, first_total, second_total, threshold
    ).select(*columns_by_name(pairs.columns), "total")


def find_collocations(
    texts: DataFrame,
    text: str,
    stop_words: DataFrame,
    by: Sequence[str] = (),
    threshold: float = 30.0,
) -> DataFrame:
    """Find bigrams that occur far more often than expected by chance, using Dunning's log-likelihood ratio."""
    tokenized = texts.select(*columns_by_name(by), words(named(text)).alias("words"))
    bigrams = tokenized.select(
        "*", posexplode_outer("words").alias("place", "second_term")
    ).filter("place > 0")
    term_cols = ["first_term", "second_term"]
    bigrams = bigrams.withColumn("first_term", F.expr("words[place - 1]"))
    # Many distinct pairs contain a stop word or other excluded token, so filter before shuffling the counts.
    pairs = materialize(
        _count(
            _normalize_and_filter_terms(
                bigrams, term_cols, _collect_if_small(stop_words)
            ),
            [*by, *term_cols],
        )
    )
    totals = {
        term_col: materialize(
            _sum_occurrences(pairs, [*by, term_col]).withColumnRenamed(
                "occurrences", f"{term_col}_total"
            )
        )
        for term_col in term_cols
    }

    marginals = _find_candidate_pairs(pairs, totals, by, threshold)
    for term_col in term_cols:
        marginals = salted_join(
            marginals, totals[term_col], [*by, term_col], weight=f"{term_col}_total"
        )
    scored = _filter_associated_pairs(
        marginals, col("first_term_total"), col("second_term_total"), threshold
    )
    return scored.select(
        *columns_by_name(by), *term_cols, "occurrences", "likelihood_ratio"
    )
