"""DuckDB reference queries for the passenger jobs that involve no model training or randomness."""

from assayer.plans.passengers.features import FEATURES, LABEL
from assayer.sources.schemas import TABLE_SCHEMAS

_LABELLED_CTE = "labelled AS (SELECT * FROM passengers WHERE survived IN (0, 1))"
_TITLE_EXPR = "split_part(split_part(full_name, ',', 2), '.', 1)"


def _nan_to_null(name: str) -> str:
    return (
        f"if(isnan({name}), NULL, {name})"
        if TABLE_SCHEMAS["passengers"][name] == "double"
        else name
    )


def _unpivot(table: str, *columns: str) -> str:
    selects = [
        f"SELECT '{name}' AS column_name, {name}::VARCHAR AS value, * FROM {table}"
        for name in columns
    ]
    return f"({' UNION ALL '.join(selects)})"


PASSENGER_MISSING_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
               count({_nan_to_null(name)}) AS non_null, count(*) - non_null AS missing,
               100 * missing / nullif(count(*), 0) AS missing_pct
        FROM passengers"""
    for position, (name, data_type) in enumerate(TABLE_SCHEMAS["passengers"].items())
)

PASSENGER_VALUE_COUNTS = f"""
SELECT column_name, value, count(*) AS occurrences, count(*) / sum(count(value)) OVER own AS share,
       count(*) OVER own AS distinct_values
FROM {_unpivot("passengers", "survived", "pclass", "sex", "ticket", "cabin", "embarked")}
GROUP BY column_name, value WINDOW own AS (PARTITION BY column_name) QUALIFY value IS NOT NULL
"""

PASSENGER_GROUP_MEANS = f"""
SELECT column_name AS group_column, value AS group_value, count(*) AS n,
       avg(survived) AS mean_survived, avg(pclass) AS mean_pclass, avg({_nan_to_null("age")}) AS mean_age,
       avg(sibsp) AS mean_sibsp, avg(parch) AS mean_parch, avg({_nan_to_null("fare")}) AS mean_fare
FROM {_unpivot("passengers", "survived", "sex", "cabin", "ticket", "embarked")}
WHERE value IS NOT NULL GROUP BY ALL
"""

PASSENGER_CROSSTABS = f"""
WITH {_LABELLED_CTE}
SELECT column_name, value,
       count(*) FILTER (survived = 0) AS n_died, count(*) FILTER (survived = 1) AS n_survived
FROM {_unpivot("labelled", "sex", "cabin", "ticket", "embarked")} WHERE value IS NOT NULL GROUP BY ALL
"""

PASSENGER_HISTOGRAMS = """
WITH cells AS (
    FROM (UNPIVOT (SELECT COLUMNS('^(pclass|age|sibsp|parch|fare)$')::DOUBLE FROM passengers)
          ON COLUMNS(*) INTO NAME column_name VALUE x)
    WHERE isfinite(x)
),
ranges AS (
    SELECT column_name, if(column_name = 'fare', 50, 10) AS k,
           min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM cells GROUP BY column_name
)
SELECT column_name, bin, lo + bin * (hi - lo) / k AS lower_edge, lo + (bin + 1) * (hi - lo) / k AS upper_edge,
       count(*) FILTER (least(k - 1, floor(k * (x - lo) / (hi - lo) + 1e-9)) = bin) AS n
FROM (SELECT *, unnest(range(k))::INT AS bin FROM ranges) JOIN cells USING (column_name)
GROUP BY column_name, bin, lo, hi, k
"""

TITLE_PATTERN_SURVIVAL = f"""
WITH {_LABELLED_CTE},
matches AS (
    SELECT survived, unnest(['working', 'professional', 'military', 'royalty']) AS pattern,
           regexp_extract({_TITLE_EXPR}, unnest([
               'Mr|Mrs|Miss|Mlle|Ms', 'Dr|Rev', 'Col|Major|Capt',
               'Master|Sir|Lady|Mme|Don|Jonkheer|the Countess'
           ])) AS "matched"
    FROM labelled
)
SELECT pattern, "matched", count(*) FILTER (survived = 0) AS n_died,
       count(*) FILTER (survived = 1) AS n_survived, avg(survived) AS survival_rate
FROM matches WHERE "matched" <> '' GROUP BY ALL
"""

_IMPUTED_NUMERIC_EXPRS = ", ".join(
    f"coalesce({_nan_to_null(name)}, (SELECT median({_nan_to_null(name)}) FROM labelled))::DOUBLE AS {name}"
    for name in ("age", "sibsp", "parch", "fare")
)

PASSENGER_FEATURES = rf"""
WITH {_LABELLED_CTE},
ports AS (SELECT embarked FROM labelled WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
titled AS (
    SELECT *, nullif(regexp_replace({_TITLE_EXPR}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') AS title,
           CASE WHEN title IN ('Dr', 'Rev') THEN 'professional'
                WHEN title IN ('Col', 'Major', 'Capt') THEN 'military'
                WHEN title IN ('Master', 'Sir', 'Lady', 'Mme', 'Don', 'Jonkheer', 'the Countess', 'Countess')
                THEN 'royalty' ELSE 'working' END AS profession,
           coalesce(embarked, (FROM ports)) AS port
    FROM passengers
)
SELECT passenger_id, survived, title, profession, {_IMPUTED_NUMERIC_EXPRS},
       if(sex = 'male', 1, 0) AS sex_male,
       if(port = 'Q', 1, 0) AS embarked_q, if(port = 'S', 1, 0) AS embarked_s,
       if(pclass = 2, 1, 0) AS pclass_2, if(pclass = 3, 1, 0) AS pclass_3,
       (profession = 'professional')::INT AS profession_professional,
       (profession = 'royalty')::INT AS profession_royalty,
       (profession = 'working')::INT AS profession_working
FROM titled
"""

PASSENGER_SPARSE_ENCODING = """
WITH cells AS (
    SELECT passenger_id, unnest([0, 1, 2, 3]) AS place,
           unnest([full_name, sex, ticket, coalesce(embarked, 'NA')]) AS value
    FROM passengers
),
numbered AS (
    SELECT passenger_id, dense_rank() OVER (ORDER BY place, value) - 1 AS level
    FROM cells WHERE value IS NOT NULL
)
SELECT passenger_id, list(level ORDER BY level) AS active, (SELECT max(level) + 1 FROM numbered) AS levels
FROM numbered GROUP BY passenger_id
"""

PASSENGER_DESCRIBE = f"""
SELECT column_name, count(x) AS n, count(*) - count(x) AS missing, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM (SELECT column_name, nullif(value, 'nan')::DOUBLE AS x
      FROM {_unpivot("passengers", "survived", "pclass", "age", "sibsp", "parch", "fare")})
GROUP BY column_name
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT passenger_id, unnest({[LABEL, *FEATURES]}) AS name, unnest(range({1 + len(FEATURES)})) AS place,
           unnest([{LABEL}, {", ".join(FEATURES)}]) AS x
    FROM ({PASSENGER_FEATURES}) WHERE survived IN (0, 1)
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n, nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.passenger_id = b.passenger_id AND a.place > b.place GROUP BY ALL
"""
