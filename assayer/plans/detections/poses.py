"""Jobs that estimate body poses in photos from a pose model's heat maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from assayer.catalog import job
from assayer.operators.poses import keypoints, limbs, locate_joints
from assayer.sources.tables import read_table, write_tables
from assayer.workspace import materialize, output_folder


def _load_joints(spark: SparkSession, source: str, threshold: float) -> DataFrame:
    return locate_joints(
        read_table(spark, source, "net_outputs").filter(col("model_name") == "pose"),
        threshold,
    )


@job
def pose_keypoints(
    spark: SparkSession, source: str, threshold: float = 0.1
) -> DataFrame:
    """Return the confidence and pixel position of 15 body joints in each photo."""
    return keypoints(_load_joints(spark, source, threshold))


@job
def pose_skeletons(
    spark: SparkSession, source: str, output: str | None = None, threshold: float = 0.1
) -> DataFrame:
    """Write and return each photo's skeleton limbs. Also writes keypoints and lists missing or malformed heat maps."""
    joints = materialize(_load_joints(spark, source, threshold))
    keypoints_df = keypoints(joints)
    unusable_maps = keypoints_df.filter(isnull("confidence")).select(
        "photo_id", "joint"
    )
    tables = {
        "limbs": limbs(joints),
        "keypoints": keypoints_df,
        "unusable_maps": unusable_maps,
    }
    return write_tables(spark, output_folder(spark, output, "pose_skeletons"), tables)[
        "limbs"
    ]
