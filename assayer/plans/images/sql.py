"""DuckDB reference queries for the image jobs that need no pixel neighbourhood operations."""

_IS_READABLE_EXPR = """coalesce(height > 0 AND width > 0 AND channels IN (1, 3)
    AND octet_length(pixels) = height::HUGEINT * width * channels, false)"""
_COLORS_CTE = f"""decoded AS (
    SELECT image_id, classname, channels,
           list_transform(regexp_extract_all(hex(pixels), '..'), lambda pair: ('0x' || pair)::INT) AS bytes
    FROM driver_images WHERE {_IS_READABLE_EXPR}
),
colors AS (
    SELECT image_id, classname, arg_min(byte, place) AS b,
           max(byte) FILTER (place % channels = channels // 2) AS g, arg_max(byte, place) AS r
    FROM (SELECT * EXCLUDE (bytes), unnest(bytes) AS byte, unnest(range(len(bytes))) AS place FROM decoded)
    GROUP BY image_id, classname, place // channels
)"""

DRIVER_CLASS_BALANCE = """
SELECT classname,
       ['normal driving', 'texting - right', 'talking on the phone - right', 'texting - left',
        'talking on the phone - left', 'operating the radio', 'drinking', 'reaching behind', 'hair and makeup',
        'talking to passenger'][try_cast(regexp_extract(classname, '^c([0-9])$', 1) AS INT) + 1] AS activity,
       count(*) AS images, count(*) / sum(count(*)) OVER () AS share
FROM driver_images WHERE classname IS NOT NULL GROUP BY classname
"""

NARROWEST_IMAGES = """
SELECT row_number() OVER (ORDER BY width NULLS LAST, image_id)::INT AS rank, image_id, width, height,
       height::BIGINT * width AS dimension,
       if(dimension IS NULL, NULL, count(*) OVER (PARTITION BY height, width)) AS same_size
FROM driver_images QUALIFY rank <= 100
"""

DRIVER_IMAGE_SURVEY = f"""
WITH {_COLORS_CTE},
measured AS (
    SELECT image_id, bool_and(r = g AND g = b) AS is_grey,
           sum(r)::BIGINT AS sum_r, sum(g)::BIGINT AS sum_g, sum(b)::BIGINT AS sum_b,
           avg(r) AS mean_r, avg(g) AS mean_g, avg(b) AS mean_b,
           CASE WHEN sum_r > greatest(sum_g, sum_b) THEN 'red' WHEN sum_g > greatest(sum_r, sum_b) THEN 'green'
                WHEN sum_b > greatest(sum_r, sum_g) THEN 'blue' ELSE 'none' END AS dominant
    FROM colors GROUP BY image_id
)
SELECT image_id, 'imgs/train/' || classname || '/' || img AS path, height::BIGINT * width AS dimension,
       {_IS_READABLE_EXPR} AS readable, measured.* EXCLUDE (image_id)
FROM driver_images LEFT JOIN measured USING (image_id)
"""

CLASS_COLOR_PROFILE = f"""
WITH {_COLORS_CTE},
shades AS (
    SELECT *, greatest(r, g, b) AS top, top - least(r, g, b) AS d,
           CASE WHEN d = 0 THEN 0 WHEN r = top THEN (g - b) / d WHEN g = top THEN 2 + (b - r) / d
                ELSE 4 + (r - g) / d END / 6 AS turn
    FROM colors WHERE classname IS NOT NULL
)
SELECT classname, count(DISTINCT image_id) AS images, count(*) AS pixel_count,
       avg((299 * r + 587 * g + 114 * b) / 255000) AS mean_grey, avg(if(turn < 0, turn + 1, turn)) AS mean_hue,
       avg(if(d = 0, 0, d / top)) AS mean_saturation, avg(top / 255) AS mean_value
FROM shades GROUP BY classname
"""

IMAGE_CHANNEL_HISTOGRAMS = f"""
WITH {_COLORS_CTE},
binned AS (
    SELECT image_id, channel, min(v) OVER own AS lo, max(v) OVER own AS hi,
           if(lo = hi, 127, least(254, 255 * (v - lo) // nullif(hi - lo, 0))) AS bin
    FROM (UNPIVOT colors ON r, g, b INTO NAME channel VALUE v) WINDOW own AS (PARTITION BY image_id, channel)
)
SELECT image_id, channel, lo, hi, list_transform(range(255), lambda bin: coalesce(tally[bin], 0)::BIGINT) AS counts
FROM (SELECT image_id, channel, lo, hi, histogram(bin) AS tally FROM binned GROUP BY ALL)
"""
