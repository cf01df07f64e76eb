"""DuckDB reference queries for the frame jobs that do not read pixel data."""

_DETECTIONS_CTE = """frames AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY frame_no) AS step,
           if(len(start_box) = 4 AND list_count(start_box) = 4, start_box::DOUBLE[], NULL) AS mark
    FROM (SELECT DISTINCT video_id, frame_no, height, width, detections, start_box FROM video_frames)
),
entries AS (
    SELECT *, e[4] * width AS x1, e[5] * height AS y1, e[6] * width AS x2, e[7] * height AS y2
    FROM (SELECT video_id, frame_no, step, height, width, unnest(detections)::DOUBLE[] AS e,
                 generate_subscripts(detections, 1)::INT - 1 AS position
          FROM frames)
    WHERE len(e) = 7 AND list_count(e) = 7 AND NOT isnan(list_max(e))
)"""

FACE_DETECTION_STREAM = f"""
WITH {_DETECTIONS_CTE}
SELECT video_id, frame_no, position, e[3] AS confidence,
       trunc(x1)::INT AS x1, trunc(y1)::INT AS y1, trunc(x2)::INT AS x2, trunc(y2)::INT AS y2
FROM entries WHERE e[3] > 0.7::DOUBLE
"""

OBJECT_TRACKING = f"""
WITH RECURSIVE {_DETECTIONS_CTE},
track(video_id, step, frame_no, status, box) AS (
    SELECT DISTINCT video_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, NULL::DOUBLE[] FROM frames
    UNION ALL
    SELECT video_id, step, frame_no,
           CASE WHEN mark IS NOT NULL THEN 'start' WHEN best IS NOT NULL THEN 'tracked' ELSE 'lost' END,
           coalesce(mark, best, box)
    FROM (
        SELECT video_id, step, frame_no, mark, box,
               first(found ORDER BY shared / (box[3] * box[4] + found[3] * found[4] - shared) DESC, position)
                   FILTER (box IS NOT NULL AND list_count(found) = 4 AND shared > 0) AS best
        FROM (
            SELECT f.video_id, f.step, f.frame_no, mark, box, position, [x1, y1, x2 - x1, y2 - y1] AS found,
                   greatest(0, least(x2, box[1] + box[3]) - greatest(x1, box[1]))
                       * greatest(0, least(y2, box[2] + box[4]) - greatest(y1, box[2])) AS shared
            FROM track JOIN frames f ON f.video_id = track.video_id AND f.step = track.step + 1
            LEFT JOIN entries ON entries.video_id = f.video_id AND entries.step = f.step
        )
        GROUP BY video_id, step, frame_no, mark, box
    )
)
SELECT video_id, frame_no, status, shown[1] AS x, shown[2] AS y, shown[3] AS w, shown[4] AS h
FROM (SELECT *, if(status = 'lost', NULL, box) AS shown FROM track WHERE box IS NOT NULL)
"""

OBJECT_TRACKING_STREAM = OBJECT_TRACKING
