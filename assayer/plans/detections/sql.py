"""DuckDB reference queries for the detection and pose jobs."""

_DETECTIONS_CTE = """runs AS (SELECT DISTINCT * FROM net_outputs WHERE model_name IN ('hourglass', 'resnet')),
found AS (
    FROM (SELECT photo_id, model_name, photo_height, photo_width,
                 generate_subscripts(detection_scores, 1)::INT - 1 AS position,
                 unnest(detection_classes) AS class_id, unnest(detection_scores)::DOUBLE AS score,
                 unnest(detection_boxes)::DOUBLE[] AS box
          FROM runs)
    WHERE score >= 0.3::DOUBLE AND NOT isnan(score) AND class_id IS NOT NULL
)"""

PHOTO_DETECTION_LABELS = f"""
WITH {_DETECTIONS_CTE}
SELECT photo_id, model_name, position, class_id,
       ['person', 'bicycle', 'car', 'motorcycle', 'airplane', 'bus', 'train', 'truck', 'boat']
           [greatest(class_id, 0)] AS class_name,
       score, trunc(box[1] * photo_height)::INT AS top_px, trunc(box[2] * photo_width)::INT AS left_px,
       trunc(box[3] * photo_height)::INT AS bottom_px, trunc(box[4] * photo_width)::INT AS right_px,
       (class_id % 125 + 125) % 125 AS palette, class_name || printf(': %.2f', round_even(score, 2)) AS caption
FROM found WHERE len(box) = 4 AND list_count(box) = 4 AND NOT isnan(list_max(box))
"""

DETECTOR_COMPARISON = f"""
WITH {_DETECTIONS_CTE}
SELECT photo_id, class_id,
       if('hourglass' IN models, count(*) FILTER (model_name = 'hourglass'), NULL) AS hourglass_count,
       if('resnet' IN models, count(*) FILTER (model_name = 'resnet'), NULL) AS resnet_count,
       hourglass_count - resnet_count AS difference,
       avg(score) FILTER (model_name = 'hourglass') AS hourglass_score,
       avg(score) FILTER (model_name = 'resnet') AS resnet_score
FROM found JOIN (SELECT photo_id, list(model_name) AS models FROM runs GROUP BY photo_id) USING (photo_id)
GROUP BY photo_id, class_id, models
"""

ANCHOR_DECODING = """
WITH entries AS (
    SELECT photo_id, generate_subscripts(anchors, 1)::INT - 1 AS anchor, unnest(anchors, max_depth := 2)
    FROM (SELECT DISTINCT photo_id, anchors FROM net_outputs WHERE model_name = 'ssd')
),
boxes AS (
    SELECT *, 0.2 + 0.15 * layer::DOUBLE AS scale,
           CASE WHEN layer = 0 THEN [0.1, 0.2, 0.2][shape + 1] WHEN shape < 5 THEN scale
                ELSE sqrt(scale * least(scale + 0.15, 1)) END AS size,
           sqrt([1, 2, 0.5, 3, 0.333, 1][shape + 1]) AS stretch, size * stretch AS w, size / stretch AS h,
           (cell_x + 0.5::DOUBLE) / grid + 0.1 * tx::DOUBLE * w AS x, w * exp(0.2 * tw::DOUBLE) AS wide,
           (cell_y + 0.5::DOUBLE) / grid + 0.1 * ty::DOUBLE * h AS y, h * exp(0.2 * th::DOUBLE) AS high
    FROM entries WHERE layer BETWEEN 0 AND 5 AND shape BETWEEN 0 AND 5 AND grid >= 1
)
SELECT photo_id, anchor, x - wide / 2 AS x1, y - high / 2 AS y1, x + wide / 2 AS x2, y + high / 2 AS y2,
       list_transform(logits, lambda logit: 1 / (1 + exp(-logit::DOUBLE))) AS scores
FROM boxes
WHERE NOT isnan(x + y + wide + high) AND len(list_filter(logits, lambda logit: NOT isnan(logit))) = len(logits)
"""

POSE_KEYPOINTS = """
WITH wanted AS (
    SELECT *, unnest(range(15))::INT AS joint
    FROM (SELECT DISTINCT * FROM net_outputs WHERE model_name = 'pose')
),
maps AS (SELECT *, list_filter(heat_maps, lambda entry: entry.joint = joint)[1] AS heat FROM wanted),
peaks AS (
    SELECT *, list_max(heat.probs) AS peak, list_position(heat.probs, peak)::BIGINT - 1 AS place,
           heat.height > 0 AND heat.width > 0 AND len(heat.probs) = heat.height::BIGINT * heat.width
               AND list_count(heat.probs) = len(heat.probs) AND NOT isnan(peak) AS usable
    FROM maps
)
SELECT photo_id, joint, if(usable, peak::DOUBLE, NULL) AS confidence,
       if(confidence > 0.1::DOUBLE, place % heat.width * photo_width // heat.width, NULL)::INT AS x,
       if(confidence > 0.1::DOUBLE, place // heat.width * photo_height // heat.height, NULL)::INT AS y
FROM peaks
"""

POSE_SKELETONS = f"""
WITH points AS (FROM ({POSE_KEYPOINTS}) WHERE x IS NOT NULL),
limbs AS (
    SELECT unnest(range(14))::INT AS limb,
           unnest([0, 1, 2, 3, 1, 5, 6, 1, 14, 8, 9, 14, 11, 12]) AS joint_a,
           unnest([1, 2, 3, 4, 5, 6, 7, 14, 8, 9, 10, 11, 12, 13]) AS joint_b
)
SELECT a.photo_id, limbs.*, a.x AS x_a, a.y AS y_a, b.x AS x_b, b.y AS y_b
FROM limbs JOIN points a ON a.joint = joint_a JOIN points b ON b.joint = joint_b AND b.photo_id = a.photo_id
"""
