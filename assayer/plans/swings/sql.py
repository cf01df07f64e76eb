"""DuckDB SQL equivalents of the clip jobs."""

SWING_CATALOG = """
WITH clips AS (
    SELECT record_no, clip_id[1][1] AS clip_id, source_video[1] AS source_video, player[1] AS player,
           sex[1] AS sex, club[1] AS club, camera_view[1] AS camera_view, slow[1][1] AS slow,
           event_frames[1] AS event_frames, bbox[1] AS bbox, split[1][1] AS split
    FROM swing_clips
),
files AS (
    SELECT file_path, split_part(file_path[12:], '.', 1) AS stem
    FROM data_files WHERE starts_with(file_path, 'videos_160/')
)
SELECT clips.*, file_path FROM clips JOIN files ON clip_id = try_cast(stem AS BIGINT)
WHERE regexp_full_match(stem, '[0-9]{1,18}')
"""

SWING_FOLD_EXPORT = f"""
SELECT fold, CASE WHEN split = fold THEN 'val' ELSE 'train' END AS role, record_no, clip_id, split, file_path
FROM (SELECT *, unnest([1, 2, 3, 4]) AS fold FROM ({SWING_CATALOG}))
"""
