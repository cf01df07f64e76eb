"""Image feature extraction: edges, corners and learned features."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    count_if,
    lit,
    sequence,
    transform,
)

from assayer.catalog import job
from assayer.functions.columns import is_complete_array
from assayer.models.classifiers import Softmax
from assayer.operators.images import (
    CANNY_THRESHOLDS,
    canny_density,
    corners,
    extract_sift_keypoints,
    sobel_magnitude,
)
from assayer.operators.inference import Network, run_inference
from assayer.plans.images.corpus import read_photos
from assayer.sources.tables import repartition_small_scan, write_table
from assayer.workspace import output_folder

_PASSTHROUGH_COLUMNS = ["image_id", "classname"]


@job
def image_sobel_profile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the Sobel magnitude of each image's greyscale and colour channels. Also writes the means per class."""
    output_dir = output_folder(spark, output, "image_sobel_profile")
    edge_strength = write_table(
        sobel_magnitude(
            repartition_small_scan(read_photos(spark, source)), _PASSTHROUGH_COLUMNS
        ),
        f"{output_dir}/edge_strength",
    )
    class_stats = edge_strength.groupBy("classname", "plane").agg(
        avg("mean_edge").alias("mean_edge")
    )
    write_table(class_stats, f"{output_dir}/class_edge_strength")
    return edge_strength.select(
        "image_id", "plane", "classname", "mean_edge", "max_edge"
    )


@job
def image_canny_edges(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    thresholds: tuple[int, int] = CANNY_THRESHOLDS,
) -> DataFrame:
    """Compute the Canny edge density of each image. Also writes the mean density per class."""
    output_dir = output_folder(spark, output, "image_canny_edges")
    edge_density = write_table(
        canny_density(
            repartition_small_scan(read_photos(spark, source)),
            _PASSTHROUGH_COLUMNS,
            thresholds,
        ),
        f"{output_dir}/edge_density",
    )
    write_table(
        edge_density.groupBy("classname").agg(avg("density").alias("mean_density")),
        f"{output_dir}/class_edge_density",
    )
    return edge_density


@job
def image_corners(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Detect up to 50 strong, well-separated corners in each image. Also writes the corner counts per class."""
    output_dir = output_folder(spark, output, "image_corners")
    detected_corners = write_table(
        corners(
            repartition_small_scan(read_photos(spark, source)), _PASSTHROUGH_COLUMNS
        ),
        f"{output_dir}/corners",
    )
    count_exprs = count("*").alias("corners"), count_if(col("rank") == 1).alias(
        "images_with_corners"
    )
    write_table(
        detected_corners.groupBy("classname").agg(*count_exprs),
        f"{output_dir}/class_corners",
    )
    return detected_corners.drop("classname")


@job
def image_sift_keypoints(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract SIFT keypoints and descriptors from each image. Also writes a summary per class."""
    output_dir = output_folder(spark, output, "image_sift_keypoints")
    keypoints = write_table(
        extract_sift_keypoints(
            repartition_small_scan(read_photos(spark, source)), _PASSTHROUGH_COLUMNS
        ),
        f"{output_dir}/keypoints",
    )
    class_stats = keypoints.groupBy("classname").agg(
        count("*").alias("keypoints"),
        count_if(col("rank") == 1).alias("images_with_keypoints"),
        avg("size").alias("mean_size"),
    )
    write_table(class_stats, f"{output_dir}/class_keypoints")
    return keypoints


@job
def driver_softmax_head(
    spark: SparkSession, source: str, channels: int = 16
) -> DataFrame:
    """Apply global average pooling to the stored feature maps, train a softmax head, and classify the images."""
    size = F.size("feature_map")
    valid_images = read_photos(spark, source).filter(
        is_complete_array(col("feature_map")) & (size > 0) & (size % channels == 0)
    )

    def channel_mean(channel: Column) -> Column:
        indices = sequence(channel, size - 1, lit(channels))
        return (
            aggregate(indices, lit(0.0), lambda acc, i: acc + col("feature_map")[i])
            * channels
            / size
        )

    means = transform(sequence(lit(0), lit(channels - 1)), channel_mean)
    features = {
        f"channel_{channel}": col("pooled")[channel] for channel in range(channels)
    }
    pooled = valid_images.select(
        *_PASSTHROUGH_COLUMNS, means.alias("pooled")
    ).withColumns(features)
    predictions = (
        Softmax(list(features), "classname", tolerance=1e-6)
        .fit(pooled)
        .transform(pooled)
    )
    return predictions.select(
        *_PASSTHROUGH_COLUMNS,
        "pooled",
        col("scores").alias("probabilities"),
        col("prediction").cast("string"),
    )


def store_network_outputs(
    spark: SparkSession,
    source: str,
    networks: Mapping[str, Network],
    output: str | None = None,
) -> DataFrame:
    """Run the pretrained `networks` on every image and write the raw output tensors, partitioned by model."""
    images = repartition_small_scan(read_photos(spark, source))
    model_outputs = [
        run_inference(images, ["image_id", "height", "width"], network).withColumn(
            "model_name", lit(name)
        )
        for name, network in networks.items()
    ]
    path = f"{output_folder(spark, output, 'store_network_outputs')}/network_outputs"
    return write_table(
        reduce(DataFrame.union, model_outputs), path, partition_by=["model_name"]
    )
