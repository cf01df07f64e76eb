"""Saved searches over a table of posts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, explode, when

from assayer.functions.columns import all_of, lookup
from assayer.functions.text import equals_term, contains_term
from assayer.operators.ordering import top_k_distinct

_AUTHOR_PREFIX = "from:"


def _utc_midnight(iso_date: str) -> datetime:
    return datetime.combine(date.fromisoformat(iso_date), time(), UTC)


@dataclass(frozen=True)
class Search:
    """A query that matches posts by keyword, phrase, hashtag or mention, or by author with the `from:` prefix.

    `since` (inclusive) and `until` (exclusive) are UTC dates such as `2022-12-06`. `newest` limits the number
    of posts returned by `find_latest_posts`; `find_posts` returns all matches. Searches that share a term
    each need a unique `name`.
    """

    term: str
    since: str | None = None
    until: str | None = None
    newest: int = 100
    name: str | None = None

    @property
    def label(self) -> str:
        """The label for this search's results: its name if set, otherwise its term."""
        return self.name or self.term

    def in_period(self) -> Column:
        """Return a predicate for posts within the search's date range."""
        bounds = [col("posted_at") >= _utc_midnight(self.since)] if self.since else []
        return all_of(
            bounds
            + ([col("posted_at") < _utc_midnight(self.until)] if self.until else [])
        )

    def matches(self) -> Column:
        """Return a predicate for posts that match the search's term and date range."""
        if self.term.startswith(_AUTHOR_PREFIX):
            return self.in_period() & equals_term(
                col("username"), self.term.removeprefix(_AUTHOR_PREFIX)
            )
        return self.in_period() & contains_term(col("content"), self.term)


def _match_searches(posts: DataFrame, searches: Sequence[Search]) -> DataFrame:
    if len({search.label for search in searches}) != len(searches) or not searches:
        raise ValueError(
            "Give at least one search, and name those that share a term apart."
        )
    matched_labels = array(
        *[when(search.matches(), search.label) for search in searches]
    )
    posts_in_range = posts.filter(
        reduce(or_, [search.in_period() for search in searches])
    )
    return posts_in_range.select(explode(matched_labels).alias("search"), "*").filter(
        col("search").isNotNull()
    )


def find_posts(posts: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return one row per `search` label and distinct matching post. All searches share a single scan."""
    return _match_searches(posts, searches).dropDuplicates(["search", "post_id"])


def find_latest_posts(posts: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return each search's latest posts, up to `newest`, with a 1-based `rank`. Ties are broken by highest post ID."""
    limit = lookup(col("search"), {search.label: search.newest for search in searches})
    newest_first = [desc("posted_at"), desc("post_id")]
    ranked = top_k_distinct(
        _match_searches(posts, searches),
        limit,
        newest_first,
        by=["search"],
        key="post_id",
    )
    return ranked.select("search", "rank", *posts.columns)
