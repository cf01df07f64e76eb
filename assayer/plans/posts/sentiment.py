"""Sentiment and vocabulary analysis of posts. Duplicate rows of a post are counted once."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, left, lit

from assayer.catalog import job
from assayer.functions.columns import nan_to_null, to_utc_date
from assayer.functions.text import clean_post
from assayer.operators.distributions import bin_index
from assayer.operators.joins import broadcast_if_small
from assayer.operators.profiling import counts_with_shares, estimate_distinct_counts
from assayer.operators.search import Search, find_posts
from assayer.operators.sentiment import polarity_scores, valence_scores
from assayer.operators.vocabulary import (
    find_collocations,
    compare_stems,
    stem_vocabulary,
    term_weights,
    top_stems,
)
from assayer.sources.delimited import write_csv
from assayer.sources.tables import read_table, write_table, write_tables
from assayer.streaming.feeds import deduplicate_stream, read_table_stream
from assayer.streaming.upserts import upsert_aggregates
from assayer.workspace import materialize, output_folder

TOPICS = (
    Search("@QuorvaneAir", since="2022-01-01"),
    Search("Velandrix", since="2022-01-01"),
    Search("zelmocoin", since="2022-09-01"),
)
PERIODS = (
    Search("@QuorvaneAir", since="2022-12-14", until="2022-12-21", name="week"),
    Search("@QuorvaneAir", since="2022-01-01", name="year"),
)
_GRID_BINS = 20


def _load_lexicon(spark: SparkSession, source: str) -> DataFrame:
    lexicon = read_table(spark, source, "lexicon")
    score_exprs = {
        name: nan_to_null(col(name))
        for name, dtype in lexicon.dtypes
        if dtype == "double"
    }
    return broadcast_if_small(lexicon.withColumns(score_exprs))


def _with_cleaned_text(posts: DataFrame) -> DataFrame:
    return posts.withColumn("cleaned", clean_post(col("content")))


def _load_corpus(spark: SparkSession, source: str) -> DataFrame:
    return _with_cleaned_text(
        read_table(spark, source, "posts")
        .select("post_id", "content")
        .dropDuplicates(["post_id"])
    )


def _score_posts(posts: DataFrame, keys: list[str], lexicon: DataFrame) -> DataFrame:
    """Return the scores, `sentiment` label and cleaned text for each post."""
    return polarity_scores(posts, keys, "cleaned", lexicon, keep_text=True)


def _filter_non_neutral(scored: DataFrame) -> DataFrame:
    """Keep only posts with positive or negative polarity."""
    return scored.filter(col("polarity") != 0)


@job
def post_clean_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each post's raw and cleaned text losslessly to CSV and return the rows read back."""
    return write_csv(
        _load_corpus(spark, source),
        f"{output_folder(spark, output, 'post_clean_export')}/posts",
    )


@job
def post_polarity(spark: SparkSession, source: str) -> DataFrame:
    """Score each cleaned post for polarity and subjectivity, and label it negative, neutral or positive."""
    return polarity_scores(
        _load_corpus(spark, source),
        ["post_id"],
        "cleaned",
        _load_lexicon(spark, source),
    )


@job
def post_valence(spark: SparkSession, source: str) -> DataFrame:
    """Compute each post's rule-based compound sentiment from raw text, since capitals and '!' affect the score."""
    return valence_scores(
        _load_corpus(spark, source),
        ["post_id"],
        "content",
        _load_lexicon(spark, source),
    )


@job
def post_stem_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Return the frequency and English stem of each token in the cleaned corpus."""
    return stem_vocabulary(_load_corpus(spark, source), "cleaned")


@job
def post_top_words(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """Return the `k` most frequent stems in the cleaned corpus, excluding stop words."""
    return top_stems(
        _load_corpus(spark, source),
        "cleaned",
        _load_lexicon(spark, source).filter("is_stop"),
        k,
    )


@job
def post_period_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    searches: Sequence[Search] = PERIODS,
) -> DataFrame:
    """Compare stem frequencies across named searches (by default, one week versus the full year for one term).

    `lift` is a stem's share in the first search divided by its share in the last. Writes matches partitioned by search.
    """
    path = f"{output_folder(spark, output, 'post_period_comparison')}/hits"
    matches = write_table(
        find_posts(read_table(spark, source, "posts"), searches),
        path,
        partition_by=["search"],
    )
    stop_words = _load_lexicon(spark, source).filter("is_stop")
    labels = [search.label for search in searches]
    return compare_stems(
        _with_cleaned_text(matches), "cleaned", stop_words, "search", labels
    )


@job
def sentiment_term_weights(spark: SparkSession, source: str, k: int = 200) -> DataFrame:
    """Compute word cloud term weights separately for positive and negative posts."""
    lexicon = _load_lexicon(spark, source)
    non_neutral = _filter_non_neutral(
        _score_posts(_load_corpus(spark, source), ["post_id"], lexicon)
    )
    return term_weights(
        non_neutral, "cleaned", lexicon.filter("is_stop"), k, by=["sentiment"]
    )


@job
def sentiment_collocations(
    spark: SparkSession, source: str, threshold: float = 30.0
) -> DataFrame:
    """Find bigram collocations separately for positive and negative posts."""
    lexicon = _load_lexicon(spark, source)
    non_neutral = _filter_non_neutral(
        _score_posts(_load_corpus(spark, source), ["post_id"], lexicon)
    )
    return find_collocations(
        non_neutral, "cleaned", lexicon.filter("is_stop"), ["sentiment"], threshold
    )


@job
def post_distinct_approx(spark: SparkSession, source: str) -> DataFrame:
    """Return row counts and approximate distinct post and author counts, per UTC month and overall."""
    month = left(to_utc_date(col("posted_at")).cast("string"), lit(len("yyyy-MM")))
    posts = read_table(spark, source, "posts").withColumn("period", month)
    return estimate_distinct_counts(
        posts, "period", {"distinct_posts": "post_id", "distinct_authors": "username"}
    )


@job
def post_sentiment_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update daily post counts and mean scores per sentiment, handling late and duplicate posts."""
    folder = output_folder(spark, output, "post_sentiment_stream")
    lexicon = _load_lexicon(spark, source)
    stream = read_table_stream(
        spark, source, "posts", ["post_id", "posted_at", "content"], folder
    )
    posts = deduplicate_stream(stream.filter(isnotnull("content")), ["post_id"])

    def score_batch(batch: DataFrame) -> DataFrame:
        dated_posts = _with_cleaned_text(batch).withColumn(
            "day", to_utc_date(col("posted_at"))
        )
        return polarity_scores(
            dated_posts, ["post_id", "day"], "cleaned", lexicon
        ).withColumn("posts", lit(1))

    keys = ["day", "sentiment"]
    aggregations = {"posts": F.sum, "polarity": F.sum, "subjectivity": F.sum}
    totals = upsert_aggregates(
        posts, f"{folder}/daily_sentiment", keys, score_batch, **aggregations
    )
    return totals.selectExpr(
        *keys,
        "posts",
        "polarity / posts AS mean_polarity",
        "subjectivity / posts AS mean_subjectivity",
    )


@job
def post_sentiment_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    topics: Sequence[Search] = TOPICS,
) -> DataFrame:
    """Run the full sentiment analysis and return negative, neutral and positive post counts per topic.

    Exports each topic's raw and cleaned text to CSV and analyses the exported text. Also writes polarity
    and valence scores per post, a 2D histogram of polarity and subjectivity, word cloud weights and each
    topic's most frequent stems.
    """
    folder = output_folder(spark, output, "post_sentiment_report")
    lexicon = _load_lexicon(spark, source)
    keys = ["topic", "post_id"]
    stop_words = lexicon.filter("is_stop")
    matches = find_posts(read_table(spark, source, "posts"), topics).withColumnRenamed(
        "search", "topic"
    )
    texts = write_csv(
        _with_cleaned_text(matches.select(*keys, "content")),
        f"{folder}/texts",
        partition_by=["topic"],
    )
    scored = materialize(_score_posts(texts, keys, lexicon))
    scores = write_table(scored.drop("cleaned"), f"{folder}/polarity")

    # Pre-aggregate in one pass; the grid and the sentiment totals both roll up from this small result.
    binned = scores.groupBy(
        "topic",
        "sentiment",
        bin_index(col("polarity"), -1.0, 1.0, _GRID_BINS).alias("polarity_bin"),
        bin_index(col("subjectivity"), 0.0, 1.0, _GRID_BINS).alias("subjectivity_bin"),
    ).agg(
        count("*").alias("posts"),
        F.sum("polarity").alias("polarity"),
        F.sum("subjectivity").alias("subjectivity"),
    )
    binned = materialize(binned)
    post_count = F.sum("posts")
    means = {
        "mean_polarity": F.sum("polarity") / post_count,
        "mean_subjectivity": F.sum("subjectivity") / post_count,
    }
    report = {
        "sentiments": counts_with_shares(
            binned,
            ["sentiment"],
            by=["topic"],
            name="posts",
            counted_in="posts",
            **means,
        ),
        "polarity_grid": binned.groupBy(
            "topic", "polarity_bin", "subjectivity_bin"
        ).agg(post_count.alias("posts")),
        "term_weights": partial(
            term_weights,
            _filter_non_neutral(scored),
            "cleaned",
            stop_words,
            by=["topic", "sentiment"],
        ),
        "top_stems": top_stems(scored, "cleaned", stop_words, by=["topic"]),
        "valence": valence_scores(texts, keys, "content", lexicon),
    }
    return write_tables(spark, folder, report)["sentiments"]
