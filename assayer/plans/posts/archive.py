"""Jobs that search, archive, ingest and upsert posts."""

from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from assayer.catalog import job
from assayer.operators.joins import latest_per_key
from assayer.operators.search import Search, find_posts, find_latest_posts
from assayer.sources.json_lines import (
    parse_iso_timestamp,
    parse_json_object,
    write_json_lines,
)
from assayer.sources.keyed_table import KeyedTable
from assayer.sources.landing import landed_lines
from assayer.sources.quarantine import accepted, store_with_quarantine
from assayer.sources.schemas import TABLE_SCHEMAS, schema_ddl
from assayer.sources.tables import read_table
from assayer.workspace import cached, run_concurrently, materialize, output_folder

LATEST_POST_SEARCHES = (
    Search("@QuorvaneAir", since="2022-01-01", newest=10_000),
    Search("zelmocoin", since="2022-09-01", newest=1_000),
    Search("Velandrix", since="2022-12-06", until="2022-12-07", newest=20),
    Search("from:quorv_ping_bot", newest=100),
)
SAVED_SEARCHES = (
    Search("@QuorvaneAir", since="2022-12-14", until="2022-12-21"),
    Search("#lanthornfiles", since="2022-12-06", until="2022-12-07"),
    Search("zelmocoin", since="2022-09-01"),
    Search("orchard routers"),
    Search("from:quorv_ping_bot"),
)
_RAW_POST_SCHEMA = (
    "id bigint, date string, content string, user struct<username: string>"
)


@job
def post_search(
    spark: SparkSession, source: str, searches: Sequence[Search] = LATEST_POST_SEARCHES
) -> DataFrame:
    """Return the latest posts matching each search by mention, keyword, author and date range."""
    return find_latest_posts(read_table(spark, source, "posts"), searches)


@job
def post_search_archive(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    searches: Sequence[Search] = SAVED_SEARCHES,
) -> DataFrame:
    """Write each search's matches to its own JSON Lines folder and return the rows read back.

    A rerun overwrites only the folders for the given searches; other archives are preserved.
    """
    labels_by_archive = {
        search.label.replace(" ", "_"): search.label for search in searches
    }
    if len(labels_by_archive) < len(searches):
        raise ValueError("Two searches would share one archive.")
    folder = output_folder(spark, output, "post_search_archive")

    def write_archive(matches: DataFrame, archive: str) -> DataFrame:
        search_matches = matches.filter(
            col("search") == labels_by_archive[archive]
        ).drop("search")
        archive_df = write_json_lines(
            search_matches, f"{folder}/archive={quote(archive, safe='@')}"
        )
        return archive_df.select(lit(archive).alias("archive"), "*")

    with cached(find_posts(read_table(spark, source, "posts"), searches)) as matches:
        archive_dfs = run_concurrently(
            spark,
            [partial(write_archive, matches, archive) for archive in labels_by_archive],
        )
    return reduce(DataFrame.unionByName, archive_dfs)


def _parse_landed_posts(spark: SparkSession, source: str) -> DataFrame:
    lines = landed_lines(spark, source, "posts")
    records = lines.select(
        "*", inline(array(parse_json_object(col("line"), _RAW_POST_SCHEMA)))
    )
    posts = records.select(
        *lines.columns,
        col("id").alias("post_id"),
        parse_iso_timestamp(col("date")).alias("posted_at"),
        "content",
        "user.username",
    )
    reject_reason = when(
        isnull("post_id"), "not one JSON object with a whole-number id"
    )
    return posts.withColumn(
        "problem",
        reject_reason.when(isnull("posted_at"), "no ISO 8601 date with an offset"),
    )


@job
def post_jsonl_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the JSON Lines files under `posts/` into a typed table and quarantine malformed lines."""
    parsed = _parse_landed_posts(spark, source).drop("modified_at")
    return store_with_quarantine(
        parsed, f"{output_folder(spark, output, 'post_jsonl_ingest')}/delivered_posts"
    )


@job
def post_table_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert landed posts into a table initialised from `posts` and return all rows with their change type.

    Landed posts are deduplicated by `post_id`, keeping the version from the latest file. Only new or
    changed rows are written, so the merge is idempotent and safe to retry after a failure.
    The `change` column is relative to the initial version of the table.
    """
    path = f"{output_folder(spark, output, 'post_table_merge')}/merged_posts"
    table = KeyedTable(
        spark, path, f"{schema_ddl('posts')}, change string", keys=["post_id"]
    )
    if table.next_version == 0:
        initial_posts = read_table(spark, source, "posts").dropDuplicates(["post_id"])
        table.upsert(initial_posts.withColumn("change", lit("unchanged")))

    order_columns = ["modified_at", "file_path", "content", "username", "posted_at"]
    latest_posts = latest_per_key(
        accepted(_parse_landed_posts(spark, source)), ["post_id"], order_columns
    )
    compared = _with_change_type(
        materialize(latest_posts.select(*TABLE_SCHEMAS["posts"])), table
    )
    changed_posts = materialize(
        compared.filter(col("change") != "unchanged").drop("change")
    )
    if not changed_posts.isEmpty():
        table.upsert(_with_change_type(changed_posts, table.before(1)))
    return table.read()


def _with_change_type(posts: DataFrame, table: KeyedTable) -> DataFrame:
    values = struct("posted_at", "content", "username")
    change_type = when(isnull("stored"), "inserted").when(
        col("stored") == values, "unchanged"
    )
    joined = posts.join(
        table.look_up(posts).select("post_id", values.alias("stored")),
        "post_id",
        "left",
    )
    return joined.select(
        *posts.columns, change_type.otherwise("updated").alias("change")
    )
