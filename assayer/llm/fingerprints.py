"""Weighted MinHash fingerprints by consistent weighted sampling (Ioffe 2010), using only DataFrame functions.

For each sample, a term of weight w draws r and c from Gamma(2, 1) and b from U(0, 1), seeded by the term and the
sample index. With t = floor(ln w / r + b), the sample is the pair (term, t) that minimizes
ln c - r (t - b + 1). Two texts draw the same pair with probability sum(min(w)) / sum(max(w)) over their terms,
which is their generalised Jaccard similarity.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    from_json,
    get,
    lit,
    log,
    lower,
    lpad,
    octet_length,
    posexplode_outer,
    replace,
    rint,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from assayer.functions.columns import columns_by_name

_BAND_SIZE = 8
_HEX_DIGITS_PER_SAMPLE = 8
_QUANTILE_BITS = 12
_UNIFORM_BITS = 24
_SAMPLE_ID_BITS = 31
_STEPS_PER_UNIT = 2.0**15
_WHITE_SPACE = "\t\n\x0b\x0c\r"


def _gamma_quantiles(probabilities: np.ndarray) -> np.ndarray:
    """Invert the Gamma(2, 1) CDF, 1 - (1 + x) exp(-x), by bisection."""
    low = np.zeros_like(probabilities)
    high = np.full_like(probabilities, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        is_below = np.log1p(middle) - middle > np.log1p(-probabilities)
        low = np.where(is_below, middle, low)
        high = np.where(is_below, high, middle)
    return high


def _with_gamma_tables(df: DataFrame) -> DataFrame:
    """Add quantile lookup tables for r and ln c, since two lookups are far cheaper than three logarithms.

    Small values of c determine the samples, so its table is quadratically spaced and indexed by a draw's square root.
    """
    midpoints = (np.arange(1 << _QUANTILE_BITS) + 0.5) / (1 << _QUANTILE_BITS)

    def to_scalar_subquery(values: np.ndarray) -> Column:
        table = from_json(lit(json.dumps(values.round(6).tolist())), "array<double>")
        return (
            df.sparkSession.range(1, numPartitions=1)
            .select(table.alias("table"))
            .scalar()
        )

    r = _gamma_quantiles(midpoints)
    c = _gamma_quantiles(midpoints**2)
    return df.withColumns(
        {"r": to_scalar_subquery(r), "log_c": to_scalar_subquery(np.log(c))}
    )


def _weighted_terms(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash (`term`) and log count (`log_weight`) of each text's distinct words, without a shuffle."""
    text = coalesce("text", lit(""))
    terms = col("terms")
    starts = col("starts")
    for character in _WHITE_SPACE:
        text = replace(text, lit(character), lit(" "))
    words = array_remove(split(text, " "), "")

    def is_run_start(index: Column) -> Column:
        return ~get(terms, index).eqNullSafe(get(terms, index - 1))

    count = coalesce(get(starts, col("run") + 1), size(terms)) - col("start")
    return (
        texts.select(
            *keys,
            sort_array(transform(words, lambda word: xxhash64(word))).alias("terms"),
        )
        .withColumn("starts", F.filter(sequence(lit(0), size(terms) - 1), is_run_start))
        .select("*", posexplode_outer(starts).alias("run", "start"))
        .select(
            *keys,
            get(terms, col("start")).alias("term"),
            log(count).alias("log_weight"),
        )
    )


def _minhash_sample(sample_index: int) -> Column:
    """Build an aggregate expression that draws one sample of a band from a text's terms and returns its id."""
    random_bits = xxhash64(col("seed").bitwiseXOR(sample_index))

    def extract_bits(offset: int, count: int) -> Column:
        return shiftrightunsigned(random_bits, offset).bitwiseAND((1 << count) - 1)

    r = get("r", extract_bits(0, _QUANTILE_BITS).cast("int"))
    log_c = get(
        "log_c",
        floor(sqrt(extract_bits(_QUANTILE_BITS, 2 * _QUANTILE_BITS))).cast("int"),
    )
    b = (extract_bits(3 * _QUANTILE_BITS, _UNIFORM_BITS) + 0.5) * 2.0**-_UNIFORM_BITS
    t = when(col("log_weight") > 0, rint(col("log_weight") / r + b - 0.5)).otherwise(
        0.0
    )
    # Pack the id of (term, t) into the low bits of an integer-valued double, so a plain min acts as an argmin.
    packed = rint((log_c - r * (t - b + 1)) * _STEPS_PER_UNIT) * 2.0 ** (
        _SAMPLE_ID_BITS + 1
    ) + (col("name") + t)
    return F.min(packed).cast("long").bitwiseAND((2 << _SAMPLE_ID_BITS) - 1)


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64, seed: int = 0
) -> DataFrame:
    """Return each text's `keys` and `fingerprint`, made of `samples` weighted samples of eight hex digits each.

    Terms are unnormalized words weighted by term frequency, so a fingerprint depends only on its own text, which
    is never truncated. Null, empty and blank texts share one fingerprint. Keys may be null. Rows with the same
    keys and text are deduplicated; different texts with the same keys each get a row. Other columns are dropped.
    Empty input gives an empty result.
    """
    if samples < 1 or samples % _BAND_SIZE:
        raise ValueError(f"samples must be a positive multiple of {_BAND_SIZE}.")
    group_keys = {f"key_{i}": key for i, key in enumerate(columns_by_name(keys))} | {
        "version": xxhash64("text")
    }
    texts = docs.select(
        *[key.alias(name) for name, key in group_keys.items()],
        col("text").cast("string"),
    )
    terms = _with_gamma_tables(_weighted_terms(texts, list(group_keys)))
    hex_samples = [
        lpad(F.hex(_minhash_sample(index)), _HEX_DIGITS_PER_SAMPLE, "0")
        for index in range(_BAND_SIZE)
    ]
    # Compute each band's samples before any shuffle, in one aggregation that is small enough for codegen.
    bands = (
        terms.withColumn("band", explode(lit(list(range(samples // _BAND_SIZE)))))
        .withColumn("seed", xxhash64(lit(seed), "band", "term"))
        .withColumn(
            "name", shiftrightunsigned("seed", 64 - _SAMPLE_ID_BITS).cast("double")
        )
        .groupBy(*group_keys, "band")
        .agg(
            coalesce(
                concat(*hex_samples), lit("0" * _BAND_SIZE * _HEX_DIGITS_PER_SAMPLE)
            ).alias("digits")
        )
    )
    sorted_bands = sort_array(collect_list(struct("band", "digits")))["digits"]
    fingerprints = bands.groupBy(*group_keys).agg(
        lower(array_join(sorted_bands, "")).alias("fingerprint")
    )
    return fingerprints.drop("version").toDF(*keys, "fingerprint")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    starts = sequence(lit(1), octet_length(left), lit(_HEX_DIGITS_PER_SAMPLE))

    def samples_match(start: Column) -> Column:
        return substring(
            left.cast("binary"), start, _HEX_DIGITS_PER_SAMPLE
        ) == substring(right.cast("binary"), start, _HEX_DIGITS_PER_SAMPLE)

    return when(
        right.isNotNull(),
        array_size(F.filter(starts, samples_match)) / array_size(starts),
    )
