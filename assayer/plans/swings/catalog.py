"""Jobs that join clip annotations to video files and split them into training and validation sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substr

from assayer.catalog import job
from assayer.operators.catalog import (
    parse_file_number,
    unwrap_arrays,
    with_preset_folds,
)
from assayer.operators.joins import salted_join
from assayer.operators.profiling import distinct_count
from assayer.sources import storage
from assayer.sources.landing import landed_files
from assayer.sources.tables import read_table, write_table, write_tables
from assayer.workspace import output_folder

VIDEO_FOLDER = "videos_160"
FOLDS = (1, 2, 3, 4)
# Number of single-element arrays wrapping each field in the source matrix file.
_ARRAY_NESTING_DEPTHS = {
    "clip_id": 2,
    "source_video": 1,
    "player": 1,
    "sex": 1,
    "club": 1,
    "camera_view": 1,
    "slow": 2,
    "event_frames": 1,
    "bbox": 1,
    "split": 2,
}


def _list_video_files(spark: SparkSession, source: str) -> DataFrame:
    file_name = substr("file_path", lit(len(VIDEO_FOLDER) + 2))
    return landed_files(spark, source, VIDEO_FOLDER).select(
        parse_file_number(file_name).alias("clip_id"), "file_path"
    )


@job
def swing_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the annotations and join each to all video files with the same `clip_id`."""
    annotations = unwrap_arrays(
        read_table(spark, source, "swing_clips"), _ARRAY_NESTING_DEPTHS
    )
    joined = salted_join(annotations, _list_video_files(spark, source), ["clip_id"])
    return joined.select(*annotations.columns, "file_path")


@job
def swing_fold_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write training and validation sets for each of the four preset folds and return the fold assignments.

    Sets are written in one pass as partitions such as `folds/fold=1/role=train`; empty sets get an empty table.
    Also writes the catalogue, its summary counts, and a list of files with no clip ID in their name.
    """
    folder = output_folder(spark, output, "swing_fold_export")
    unnumbered = (
        _list_video_files(spark, source)
        .filter(col("clip_id").isNull())
        .select("file_path")
    )
    tables = write_tables(
        spark,
        folder,
        {"catalog": swing_catalog(spark, source), "unnumbered_files": unnumbered},
    )
    catalog = tables["catalog"]
    summary = catalog.agg(
        count("*").alias("pairs"),
        distinct_count(col("source_video")).alias("source_videos"),
    )
    write_table(summary, f"{folder}/summary")
    fold_assignments = write_table(
        with_preset_folds(catalog, "split", FOLDS), f"{folder}/folds", ["fold", "role"]
    )
    for path in [
        f"{folder}/folds/fold={fold}/role={role}"
        for fold in FOLDS
        for role in ("train", "val")
    ]:
        if not storage.exists(spark, path):
            write_table(catalog.limit(0), path)
    return fold_assignments.select(
        "fold", "role", "record_no", "clip_id", "split", "file_path"
    )
