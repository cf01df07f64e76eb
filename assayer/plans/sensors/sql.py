"""DuckDB SQL equivalents of the engine jobs."""

_NUMBERED_READINGS_CTE = """placed AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, unit_num ORDER BY time_cycles) AS place,
           count(*) OVER (PARTITION BY dataset, unit_num) AS readings
    FROM (SELECT DISTINCT * FROM sensor_readings)
)"""

UNIT_LIFETIME_STREAM = """
SELECT dataset, unit_num, count(DISTINCT time_cycles) AS cycles, max(time_cycles) AS last_cycle
FROM sensor_readings GROUP BY ALL
"""

UNIT_LIFETIME_HISTOGRAM = f"""
WITH lives AS ({UNIT_LIFETIME_STREAM}),
grid AS (
    SELECT dataset, min(cycles) - (min(cycles) = max(cycles))::INT / 2 AS lo,
           max(cycles) + (min(cycles) = max(cycles))::INT / 2 AS hi, unnest(range(10))::INT AS bin
    FROM lives GROUP BY dataset
)
SELECT dataset, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
       count(*) FILTER (least(9, floor(10 * (cycles - lo) / (hi - lo))) = bin) AS units
FROM grid JOIN lives USING (dataset) GROUP BY dataset, bin, lo, hi
"""

SENSOR_MOVING_AVERAGE = f"""
WITH {_NUMBERED_READINGS_CTE}
SELECT dataset, unit_num, time_cycles, meas_2,
       if(bool_or(meas_2 IS NULL OR isnan(meas_2)) OVER near, NULL, sum(meas_2) OVER near / 51) AS smoothed
FROM placed
WINDOW near AS (PARTITION BY dataset, unit_num ORDER BY place ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
"""

# Compute the least-squares cubic fit by projecting onto polynomials that are orthogonal over -25..25.
SENSOR_SMOOTHED_TRACES = f"""
WITH {_NUMBERED_READINGS_CTE},
polynomials AS (
    SELECT x, unnest([0, 1, 2, 3]) AS degree, unnest([1, x, x * x - 650 / 3, x * x * x - 1949 / 5 * x]) AS y
    FROM range(-25, 26) AS offsets(x)
),
basis AS (SELECT x, degree, y / sqrt(sum(y * y) OVER (PARTITION BY degree)) AS y FROM polynomials),
weights AS (
    SELECT own.x AS own_offset, other.x AS other_offset, sum(own.y * other.y) AS weight
    FROM basis own JOIN basis other USING (degree) GROUP BY ALL
),
series AS (
    SELECT *, least(greatest(place, 26), readings - 25) AS centre
    FROM placed UNPIVOT INCLUDE NULLS (raw FOR sensor IN (COLUMNS('^meas_|^op_1$')))
),
fitted AS (
    SELECT own.dataset, own.unit_num, own.time_cycles, own.sensor, any_value(own.raw) AS raw,
           if(count(*) FILTER (NOT isnan(other.raw)) = 51, sum(weight * other.raw), NULL) AS smoothed
    FROM series own JOIN weights ON own_offset = own.place - own.centre
    LEFT JOIN series other ON other.dataset = own.dataset AND other.unit_num = own.unit_num
        AND other.sensor = own.sensor AND other.place = own.centre + other_offset
    GROUP BY ALL
)
SELECT *, max(smoothed) FILTER (sensor = 'op_1') OVER reading AS op_1_smoothed
FROM fitted WINDOW reading AS (PARTITION BY dataset, unit_num, time_cycles) QUALIFY sensor <> 'op_1'
"""

SENSOR_LOG_STUDY = r"""
WITH lines AS (
    SELECT file_path, regexp_extract(file_path, '^sensors/[^/]+/train_([^/]+)\.txt$', 1) AS dataset,
           rtrim(unnest(regexp_split_to_array(decode(content), '\r?\n')), ' ') AS line
    FROM data_files WHERE regexp_full_match(file_path, 'sensors/[^/]+/train_[^/]+\.txt')
),
good AS (
    SELECT file_path, dataset, string_split(line, ' ') AS fields,
           try_cast(fields[1] AS BIGINT) AS unit_num, try_cast(fields[2] AS BIGINT) AS time_cycles
    FROM lines WHERE regexp_full_match(line, '-?\d+ -?\d+( -?\d+(\.\d+)?){24}')
)
SELECT file_path, dataset, unit_num, time_cycles,
       fields[3:5]::DOUBLE[] AS settings, fields[6:26]::DOUBLE[] AS measurements,
       count(DISTINCT time_cycles) OVER (PARTITION BY dataset, unit_num) AS life_cycles
FROM good WHERE unit_num IS NOT NULL AND time_cycles IS NOT NULL
"""
