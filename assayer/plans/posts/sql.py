"""DuckDB SQL equivalents of the post jobs. Stemming and approximate count jobs have no SQL equivalent."""

_WHITESPACE_CHARS = r"\t-\r\x85\pZ"
_DISTINCT_POSTS_CTE = "once AS (SELECT DISTINCT * FROM posts)"


def _build_hits_cte(search_values: str) -> str:
    """Build the `hits` CTE from SQL VALUES rows of (term, start date, exclusive end date, limit)."""
    return f"""hits AS (
    SELECT term, most, once.*
    FROM once JOIN (VALUES {search_values}) AS searches(term, since, until, most)
      ON make_timestamp(epoch_us(posted_at)) >= coalesce(since::DATE, '-infinity')
     AND make_timestamp(epoch_us(posted_at)) < coalesce(until::DATE, 'infinity')
    WHERE if(starts_with(term, 'from:'), lower(username) = term[6:],
             regexp_matches(content, '(?i)(^|\\W)' || term || '(\\W|$)'))
)"""


_LATEST_SEARCH_VALUES = """('@QuorvaneAir', '2022-01-01', NULL, 10000), ('zelmocoin', '2022-09-01', NULL, 1000),
    ('Velandrix', '2022-12-06', '2022-12-07', 20), ('from:quorv_ping_bot', NULL, NULL, 100)"""
_SAVED_SEARCH_VALUES = """('@QuorvaneAir', '2022-12-14', '2022-12-21', NULL), ('#lanthornfiles', '2022-12-06', '2022-12-07', NULL),
    ('zelmocoin', '2022-09-01', NULL, NULL), ('orchard routers', NULL, NULL, NULL),
    ('from:quorv_ping_bot', NULL, NULL, NULL)"""
_TOPIC_SEARCH_VALUES = """('@QuorvaneAir', '2022-01-01', NULL, NULL), ('Velandrix', '2022-01-01', NULL, NULL),
    ('zelmocoin', '2022-09-01', NULL, NULL)"""

POST_SEARCH = f"""
WITH {_DISTINCT_POSTS_CTE}, {_build_hits_cte(_LATEST_SEARCH_VALUES)}
SELECT term AS search, row_number() OVER (PARTITION BY term ORDER BY posted_at DESC, post_id DESC)::INT AS rank,
       post_id, posted_at, content, username
FROM hits QUALIFY rank <= most
"""

POST_SEARCH_ARCHIVE = f"""
WITH {_DISTINCT_POSTS_CTE}, {_build_hits_cte(_SAVED_SEARCH_VALUES)}
SELECT replace(term, ' ', '_') AS archive, post_id, posted_at, content, username FROM hits
"""

_LANDED_POSTS_CTE = r"""lines AS (
    SELECT file_path, modified_at, unnest(regexp_split_to_array(decode(content), '\r?\n')) AS line
    FROM data_files WHERE starts_with(file_path, 'posts/')
),
objects AS (SELECT *, try_cast(line AS JSON) AS object FROM lines),
delivered AS (
    SELECT file_path, modified_at, try_cast(object ->> 'id' AS BIGINT) AS post_id,
           try_cast(object ->> 'date' AS TIMESTAMPTZ) AS posted_at,
           object ->> 'content' AS content, object ->> '$.user.username' AS username
    FROM objects
    WHERE json_type(object, '$.id') IN ('BIGINT', 'UBIGINT') AND post_id IS NOT NULL AND posted_at IS NOT NULL
      AND regexp_matches(object ->> 'date', 'T[0-9:.]+(Z|[+-][0-9:]+)$')
)"""

POST_JSONL_INGEST = (
    f"WITH {_LANDED_POSTS_CTE} SELECT * EXCLUDE (modified_at) FROM delivered"
)

POST_TABLE_MERGE = f"""
WITH {_DISTINCT_POSTS_CTE}, {_LANDED_POSTS_CTE},
winners AS (
    SELECT DISTINCT ON (post_id) post_id, posted_at, content, username FROM delivered
    ORDER BY modified_at DESC, file_path DESC, content DESC NULLS LAST, username DESC NULLS LAST, posted_at DESC
)
SELECT winners.*,
       CASE WHEN once.post_id IS NULL THEN 'inserted'
            WHEN winners IS NOT DISTINCT FROM once THEN 'unchanged' ELSE 'updated' END AS change
FROM winners LEFT JOIN once ON winners.post_id = once.post_id
UNION ALL SELECT *, 'unchanged' FROM once ANTI JOIN winners USING (post_id)
"""

POST_CLEAN_EXPORT = rf"""
SELECT DISTINCT post_id, content,
       content.regexp_replace('@\w+', '', 'g').replace('#', '').regexp_replace('RT[{_WHITESPACE_CHARS}]+', '', 'g')
              .regexp_replace('https?://[^{_WHITESPACE_CHARS}]+', '', 'g').replace(chr(10), ' ') AS cleaned
FROM posts
"""

_SCORED_CTE = rf"""cleaned AS ({POST_CLEAN_EXPORT}),
words AS (
    SELECT post_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT post_id, regexp_extract_all(replace(lower(cleaned), chr(8217), ''''), '[\pL\p{{Nd}}'']+') AS found
          FROM cleaned)
),
rated AS (
    SELECT post_id, polarity, coalesce(subjectivity, 0) AS subjectivity,
           coalesce(lag(intensity) OVER text, 1) AS scale,
           lag(is_negation) OVER text
               OR (lag(intensity) OVER text IS NOT NULL AND lag(is_negation, 2) OVER text) AS negated
    FROM words LEFT JOIN lexicon USING (word)
    WINDOW text AS (PARTITION BY post_id ORDER BY place) QUALIFY polarity IS NOT NULL
),
means AS (
    SELECT post_id, count(*)::INT AS hits,
           avg(least(1, greatest(-1, polarity * scale)) * if(negated, -0.5, 1)) AS p,
           avg(least(1, greatest(0, subjectivity * scale))) AS s
    FROM rated GROUP BY post_id
),
scored AS (
    SELECT post_id, coalesce(hits, 0) AS hits, if(content IS NULL, NULL, coalesce(p, 0)) AS polarity,
           if(content IS NULL, NULL, coalesce(s, 0)) AS subjectivity,
           ['Negative', 'Neutral', 'Positive'][sign(polarity) + 2] AS sentiment
    FROM cleaned LEFT JOIN means USING (post_id)
)"""
_MEAN_EXPRS = "avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity"

POST_POLARITY = f"WITH {_SCORED_CTE} FROM scored"

POST_SENTIMENT_STREAM = f"""
WITH {_DISTINCT_POSTS_CTE}, {_SCORED_CTE}
SELECT make_timestamp(epoch_us(posted_at))::DATE AS day, sentiment, count(*) AS posts, {_MEAN_EXPRS}
FROM once JOIN scored USING (post_id) WHERE content IS NOT NULL GROUP BY ALL
"""

POST_SENTIMENT_REPORT = f"""
WITH {_DISTINCT_POSTS_CTE}, {_build_hits_cte(_TOPIC_SEARCH_VALUES)}, {_SCORED_CTE}
SELECT term AS topic, sentiment, count(*) AS posts,
       count(*) / sum(count(*)) OVER (PARTITION BY term) AS share, {_MEAN_EXPRS}
FROM hits JOIN scored USING (post_id) GROUP BY term, sentiment
"""

_TERMS_CTE = rf"""{_SCORED_CTE},
terms AS (
    SELECT sentiment, post_id, place, regexp_replace(word, '''s$', '') AS term
    FROM words JOIN scored USING (post_id)
    WHERE sentiment <> 'Neutral' AND length(term) >= 2 AND NOT regexp_full_match(term, '\p{{Nd}}+')
      AND term NOT IN (SELECT word FROM lexicon WHERE is_stop)
)"""

SENTIMENT_TERM_WEIGHTS = f"""
WITH {_TERMS_CTE}
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY count(*) DESC, term)::INT AS rank, term,
       count(*) AS occurrences, count(*) / max(count(*)) OVER (PARTITION BY sentiment) AS weight
FROM terms GROUP BY sentiment, term QUALIFY rank <= 200
"""

SENTIMENT_COLLOCATIONS = f"""
WITH {_TERMS_CTE},
pairs AS (
    SELECT a.sentiment, a.term AS first_term, b.term AS second_term, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY a.sentiment, a.term) AS r,
           sum(count(*)) OVER (PARTITION BY a.sentiment, b.term) AS c,
           sum(count(*)) OVER (PARTITION BY a.sentiment) AS t
    FROM terms a JOIN terms b ON a.post_id = b.post_id AND a.place + 1 = b.place
    GROUP BY a.sentiment, a.term, b.term
),
cells AS (
    SELECT *, unnest([n, r - n, c - n, t - r - c + n]) AS observed,
           unnest([r * c, r * (t - c), (t - r) * c, (t - r) * (t - c)]) / t AS expected
    FROM pairs WHERE n * t > r * c
)
SELECT sentiment, first_term, second_term, n AS occurrences,
       2 * sum(observed * ln(observed / expected)) AS likelihood_ratio
FROM cells WHERE observed > 0 GROUP BY ALL HAVING likelihood_ratio > 30
"""

POST_VALENCE = rf"""
WITH texts AS (
    SELECT DISTINCT post_id, regexp_matches(content, '\p{{Ll}}') AS mixed_case,
           0.292::DOUBLE * least(4, len(regexp_extract_all(content, '!'))) AS e,
           regexp_split_to_array(content, '[{_WHITESPACE_CHARS}]')
               .list_transform(lambda token: regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'))
               .list_filter(lambda token: token <> '') AS found
    FROM posts WHERE content IS NOT NULL
),
tokens AS (SELECT post_id, mixed_case, unnest(found) AS token, generate_subscripts(found, 1) AS place FROM texts),
scores AS (
    SELECT post_id, coalesce(sign(valence), 0) * (
               coalesce(abs(valence), 0) + if(mixed_case AND NOT regexp_matches(token, '\p{{Ll}}'), 0.733, 0)
               + coalesce(lag(boost, 1) OVER text, 0) + 0.95 * coalesce(lag(boost, 2) OVER text, 0)
               + 0.9 * coalesce(lag(boost, 3) OVER text, 0))
           * pow(-0.74, count(*) FILTER (is_negation) OVER (text ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING))
           * coalesce(1 + sign(place - min(place) FILTER (lower(token) = 'but') OVER post) / 2, 1) AS score
    FROM tokens LEFT JOIN lexicon ON word = lower(token)
    WINDOW text AS (PARTITION BY post_id ORDER BY place), post AS (PARTITION BY post_id)
),
sums AS (
    SELECT post_id, e, coalesce(sum(score), 0) AS s, count(*) FILTER (abs(score) < 1e-9) AS zeros,
           coalesce(sum(score + 1) FILTER (score >= 1e-9), 0) AS up,
           coalesce(sum(1 - score) FILTER (score <= -1e-9), 0) AS down
    FROM texts LEFT JOIN scores USING (post_id) GROUP BY post_id, e
),
masses AS (
    SELECT post_id, if(abs(s) < 1e-9, 0, s + sign(s) * e) AS total, zeros,
           up + if(up - down >= 1e-9, e, 0) AS above, down + if(down - up >= 1e-9, e, 0) AS below,
           greatest(above + below + zeros, 1) / 100 AS percent
    FROM sums
)
SELECT post_id, total / sqrt(total * total + 15) AS compound,
       above / percent AS positive, zeros / percent AS neutral, below / percent AS negative
FROM masses
"""
