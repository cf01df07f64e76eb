"""DuckDB reference queries for the evaluation jobs."""

_VALID_CASES_CTE = "decided AS (SELECT * FROM eval_cases WHERE label IS NOT NULL AND prediction IS NOT NULL)"
_CLASSES_CTE = "classes AS (SELECT DISTINCT model_name, unnest([label, prediction]) AS class FROM decided)"

CLASSIFIER_SCORECARD = f"""
WITH {_VALID_CASES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS middle_rank
    FROM decided WHERE label IN (0, 1) AND NOT isnan(score)
),
scored AS (
    SELECT model_name, count(*) AS n_scored,
           avg(-ln(least(1, greatest(1e-15, if(label = 1, score, 1 - score))))) AS log_loss,
           (sum(label * middle_rank) - sum(label) * (sum(label) + 1) / 2)
               / nullif(sum(label) * sum(1 - label), 0) AS auc
    FROM ranked GROUP BY ALL
)
SELECT model_name, n, accuracy, coalesce(n_scored, 0) AS n_scored, log_loss, auc
FROM (SELECT model_name, count(*) AS n, avg((label = prediction)::INT) AS accuracy FROM decided GROUP BY ALL)
LEFT JOIN scored USING (model_name)
"""

CONFUSION_MATRIX = f"""
WITH {_VALID_CASES_CTE}, {_CLASSES_CTE},
cells AS (
    SELECT a.model_name, a.class AS actual, p.class AS predicted, count(d.case_id) AS n
    FROM classes a JOIN classes p ON a.model_name = p.model_name
    LEFT JOIN decided d ON d.model_name = a.model_name AND d.label = a.class AND d.prediction = p.class
    GROUP BY ALL
)
SELECT *, n / nullif(sum(n) OVER (PARTITION BY model_name, actual), 0) AS share FROM cells
"""

CLASSIFICATION_REPORT = f"""
WITH {_VALID_CASES_CTE}, {_CLASSES_CTE},
rates AS (
    SELECT model_name, class::VARCHAR AS entry,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS p,
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS r,
           count(*) FILTER (label = class) AS support
    FROM classes JOIN decided USING (model_name) GROUP BY model_name, class
),
figures AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM rates)
SELECT model_name, entry, p AS "precision", r AS recall, f AS f1, support FROM figures
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM figures GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM figures GROUP BY model_name
"""

ROC_CURVE = """
WITH steps AS (
    SELECT model_name, score AS threshold,
           count(*) FILTER (label = 0) AS zeros, count(*) FILTER (label = 1) AS ones
    FROM eval_cases WHERE label IN (0, 1) AND NOT isnan(score) GROUP BY ALL
),
kept AS (
    SELECT model_name, threshold,
           (sum(zeros) OVER down)::BIGINT AS false_positives, (sum(ones) OVER down)::BIGINT AS true_positives,
           sum(zeros) OVER down / sum(zeros) OVER whole AS fpr,
           sum(ones) OVER down / sum(ones) OVER whole AS tpr
    FROM steps
    WINDOW whole AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY sum(zeros) OVER whole > 0 AND sum(ones) OVER whole > 0
        AND (row_number() OVER down = 1 OR [zeros, ones] IS DISTINCT FROM lead([zeros, ones]) OVER down)
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point,
       threshold, false_positives, true_positives, fpr, tpr
FROM kept
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0, 0, 0 FROM kept
"""

SENSITIVITY_THRESHOLD = f"""
SELECT model_name, threshold, tpr AS sensitivity, 1 - fpr AS specificity, fpr AS false_positive_rate
FROM ({ROC_CURVE}) WHERE tpr > 0.95
QUALIFY point = min(point) OVER (PARTITION BY model_name)
"""
