"""Equivalent DuckDB SQL queries for the wine jobs that involve no model training or randomness."""

from assayer.sources.schemas import WINE_MEASUREMENTS

_COLUMNS = [*WINE_MEASUREMENTS, "quality"]
_UNPIVOTED_CTE = f"""cells AS (
    SELECT wine_id, quality, unnest(range({len(_COLUMNS)})) AS place, unnest({_COLUMNS}) AS name,
           nullif(unnest([{", ".join(_COLUMNS)}]), 'NaN') AS x
    FROM wines
)"""
_QUARTILE_EXPRS = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"

WINE_EXPLORE_REPORT = f"""
WITH {_UNPIVOTED_CTE}
SELECT name AS column_name, count(x) AS n, count(*) - count(x) AS missing, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS minimum, {_QUARTILE_EXPRS}, max(x) AS maximum
FROM cells GROUP BY name
"""

WINE_BOX_STATS = f"""
WITH {_UNPIVOTED_CTE},
rated AS (FROM cells WHERE name <> 'quality' AND quality IS NOT NULL AND x IS NOT NULL),
judged AS (
    SELECT *, x NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
    FROM rated JOIN (SELECT name, quality, {_QUARTILE_EXPRS} FROM rated GROUP BY ALL) USING (name, quality)
)
SELECT name AS feature, quality, count(*) AS n, q1, median, q3,
       least(q1, min(x) FILTER (NOT is_outlier)) AS whisker_low,
       greatest(q3, max(x) FILTER (NOT is_outlier)) AS whisker_high, count(*) FILTER (is_outlier) AS outliers
FROM judged GROUP BY name, quality, q1, median, q3
"""

WINE_CORRELATIONS = f"""
WITH {_UNPIVOTED_CTE}
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
       nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.wine_id = b.wine_id AND a.place > b.place GROUP BY ALL
"""

WINE_PAIR_DENSITY = f"""
WITH {_UNPIVOTED_CTE},
binned AS (
    SELECT *, min(x) OVER own AS lo, max(x) OVER own AS hi,
           if(lo = hi, 10, least(19, floor(20 * (x - lo) / (hi - lo) + 1e-9)))::INT AS bin
    FROM cells WHERE name <> 'quality' AND isfinite(x) WINDOW own AS (PARTITION BY name)
)
SELECT a.name AS column_a, b.name AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n
FROM binned a JOIN binned b ON a.wine_id = b.wine_id AND a.place >= b.place GROUP BY ALL
"""

WINE_STANDARDIZE = f"""
WITH {_UNPIVOTED_CTE},
scaled AS (
    SELECT *, if(min(x) OVER own = max(x) OVER own, x - x, (x - avg(x) OVER own) / stddev_pop(x) OVER own) AS z
    FROM cells WHERE name <> 'quality' WINDOW own AS (PARTITION BY name)
)
SELECT wine_id,
       CASE WHEN quality BETWEEN 1 AND 3 THEN '1' WHEN quality BETWEEN 4 AND 6 THEN '2'
            WHEN quality BETWEEN 7 AND 10 THEN '3' END AS band,
       list(z ORDER BY place) AS scaled
FROM scaled GROUP BY wine_id, quality
"""

WINE_CSV_INFO = r"""
WITH files AS (
    SELECT list_filter(regexp_split_to_array(decode(content), '\r?\n'), lambda line: trim(line) <> '') AS lines
    FROM data_files WHERE starts_with(file_path, 'wines/')
),
records AS (
    SELECT string_split(lines[1], ',')[2:] AS header, string_split(unnest(lines[2:]), ',')[2:] AS fields
    FROM files
),
cells AS (
    SELECT generate_subscripts(header, 1)::INT - 1 AS position, trim(unnest(header), '"') AS column_name,
           nullif(nullif(trim(unnest(fields), '"'), ''), 'NA') AS value
    FROM records
)
SELECT position, column_name,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'bigint'
            WHEN count(try_cast(value AS DOUBLE)) = count(value) THEN 'double' ELSE 'string' END AS data_type,
       count(value) AS non_null, count(*) AS total_rows
FROM cells GROUP BY position, column_name
"""
