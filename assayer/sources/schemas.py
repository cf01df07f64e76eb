"""Schemas for all input tables."""

WINE_MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
ENGINE_SETTINGS = tuple(f"op_{index}" for index in range(1, 4))
ENGINE_SENSORS = tuple(f"meas_{index}" for index in range(1, 22))

_IMAGE_SCHEMA = {"height": "int", "width": "int", "channels": "int", "pixels": "binary"}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "posts": {
        "post_id": "bigint",
        "posted_at": "timestamp",
        "content": "string",
        "username": "string",
    },
    "lexicon": {
        "word": "string",
        **dict.fromkeys(
            ("polarity", "subjectivity", "intensity", "valence", "boost"), "double"
        ),
        "is_negation": "boolean",
        "is_stop": "boolean",
    },
    "passengers": {
        "passenger_id": "bigint",
        "survived": "int",
        "pclass": "int",
        "full_name": "string",
        "sex": "string",
        "age": "double",
        "sibsp": "int",
        "parch": "int",
        "ticket": "string",
        "fare": "double",
        "cabin": "string",
        "embarked": "string",
    },
    "wines": {
        "wine_id": "bigint",
        **dict.fromkeys(WINE_MEASUREMENTS, "double"),
        "quality": "int",
    },
    "eval_cases": {
        "case_id": "bigint",
        "model_name": "string",
        "label": "int",
        "prediction": "int",
        "score": "double",
    },
    "sensor_readings": {
        "unit_num": "bigint",
        "dataset": "string",
        "time_cycles": "bigint",
        **dict.fromkeys(ENGINE_SETTINGS + ENGINE_SENSORS, "double"),
    },
    # Lead exports also contain tracking and demographic columns. They are excluded so that no job reads them.
    "leads": {
        "crm_reference_id": "string",
        "program": "string",
        "student_type": "string",
        "exported_at": "timestamp",
        "date_inq": "date",
        "application_create_date": "date",
        "application_submit_date": "date",
        "application_decision_date": "date",
        "enrolled_date": "date",
        "started_classes": "string",
    },
    "swing_clips": {
        "record_no": "bigint",
        "clip_id": "array<array<bigint>>",
        **dict.fromkeys(
            ("source_video", "player", "sex", "club", "camera_view"), "array<string>"
        ),
        "slow": "array<array<int>>",
        "event_frames": "array<array<int>>",
        "bbox": "array<array<double>>",
        "split": "array<array<int>>",
    },
    "data_files": {
        "file_path": "string",
        "modified_at": "timestamp",
        "size_bytes": "bigint",
        "content": "binary",
    },
    "driver_images": {
        "image_id": "bigint",
        "img": "string",
        "classname": "string",
        **_IMAGE_SCHEMA,
        "feature_map": "array<float>",
    },
    "video_frames": {
        "video_id": "bigint",
        "frame_no": "bigint",
        "captured_at": "timestamp",
        **_IMAGE_SCHEMA,
        "detections": "array<array<float>>",
        "start_box": "array<int>",
    },
    "net_outputs": {
        "photo_id": "bigint",
        "model_name": "string",
        "photo_height": "int",
        "photo_width": "int",
        "detection_boxes": "array<array<float>>",
        "detection_scores": "array<float>",
        "detection_classes": "array<int>",
        "heat_maps": "array<struct<joint:int, height:int, width:int, probs:array<float>>>",
        "anchors": (
            "array<struct<layer:int, grid:int, cell_y:int, cell_x:int, shape:int,"
            " ty:float, tx:float, th:float, tw:float, logits:array<float>>>"
        ),
    },
}


def schema_ddl(table_name: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table_name].items()
    )
