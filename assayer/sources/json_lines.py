"""JSON Lines utilities: strict parsing of input lines and lossless round-trip archiving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    translate,
    when,
)

from assayer.sources import storage

_ARCHIVE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": False,
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` in JSON Lines format and return the data read back from storage."""
    storage.require_safe_to_overwrite(df.sparkSession, path)
    df.write.save(path, "json", "overwrite", **_ARCHIVE_OPTIONS)
    return df.sparkSession.read.load(path, "json", df.schema, **_ARCHIVE_OPTIONS)


def parse_json_object(line: Column, schema: str) -> Column:
    """Parse `line` with the given `schema`, returning null unless it is exactly one JSON object."""
    # Spark ignores trailing content after a top-level value. To detect it, wrap the line in an array, append a
    # sentinel that the line cannot contain, and check that the sentinel is parsed as the second element.
    sentinel = md5(line)
    elements = from_json(
        concat(lit("["), line, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    is_single_object = line.rlike(r"\A\s*\{") & (get(elements, 1) == sentinel)
    return when(is_single_object, from_json(line, schema, _STRICT_JSON_OPTIONS))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset or Z suffix, returning null for any other input."""
    with_seconds = regexp_replace(
        translate(text, ",", "."), r"(T\d\d:\d\d)(?=[Z+-])", "$1:00"
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
