"""Image ingestion and profiling of classes, resolutions and colours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    element_at,
    isnotnull,
    lit,
    octet_length,
    split,
    when,
)

from assayer.catalog import job
from assayer.functions.columns import lookup
from assayer.operators.images import (
    channel_histograms,
    color_profile,
    color_statistics,
    is_valid_image,
)
from assayer.operators.joins import with_group_aggregates
from assayer.operators.ordering import top_k
from assayer.operators.profiling import counts_with_shares, profile_missing_values
from assayer.operators.sampling import exact_sample, sample_per_group
from assayer.sources.image_files import read_landed_images
from assayer.sources.tables import (
    read_table,
    repartition_small_scan,
    write_table,
    write_tables,
)
from assayer.workspace import materialize, output_folder

# Driver activity for each class label.
ACTIVITIES = {
    "c0": "normal driving",
    "c1": "texting - right",
    "c2": "talking on the phone - right",
    "c3": "texting - left",
    "c4": "talking on the phone - left",
    "c5": "operating the radio",
    "c6": "drinking",
    "c7": "reaching behind",
    "c8": "hair and makeup",
    "c9": "talking to passenger",
}


def read_photos(spark: SparkSession, source: str) -> DataFrame:
    """Read the `driver_images` table."""
    return read_table(spark, source, "driver_images")


def _image_path() -> Column:
    return concat(lit("imgs/train/"), "classname", lit("/"), "img").alias("path")


def _pixel_count() -> Column:
    return (col("height").cast("bigint") * col("width")).alias("dimension")


def _class_balance(images: DataFrame) -> DataFrame:
    counts = counts_with_shares(
        images.filter(isnotnull("classname")), ["classname"], name="images"
    )
    return counts.select(
        "classname",
        lookup(col("classname"), ACTIVITIES).alias("activity"),
        "images",
        "share",
    )


@job
def image_folder_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode the files under `imgs/` and write tables of images and unreadable files.

    The class label is the parent directory name. The format is detected from the content, never the file extension.
    """
    output_dir = output_folder(spark, output, "image_folder_ingest")
    path_parts = split("file_path", "/")
    decoded = read_landed_images(spark, source, "imgs")
    name_cols = element_at(path_parts, -2).alias("classname"), element_at(
        path_parts, -1
    ).alias("img")
    images = write_table(
        decoded.select("file_path", *name_cols, *decoded.columns[1:]),
        f"{output_dir}/images",
    )
    write_table(
        images.filter(~col("readable")).select("file_path"),
        f"{output_dir}/unreadable_files",
    )
    return images


@job
def driver_class_balance(spark: SparkSession, source: str) -> DataFrame:
    """Return the count and proportion of images for each activity."""
    return _class_balance(read_photos(spark, source))


@job
def narrowest_images(spark: SparkSession, source: str, k: int = 100) -> DataFrame:
    """Return the `k` narrowest images by declared width, with the number of images at the same resolution."""
    images = read_photos(spark, source).select("image_id", "width", "height")
    narrowest = top_k(images, k, [asc_nulls_last("width"), col("image_id")])
    resolution_counts = images.groupBy("width", "height").agg(
        count("*").alias("same_size")
    )
    joined = narrowest.join(resolution_counts, ["width", "height"], "left")
    return joined.select("rank", *images.columns, _pixel_count(), "same_size")


@job
def image_class_sample(
    spark: SparkSession, source: str, draws: int = 32, seed: int = 0
) -> DataFrame:
    """Randomly sample images from each class, with replacement, for manual review."""
    labelled = (
        read_photos(spark, source)
        .filter(isnotnull("classname"))
        .select("classname", "image_id", _image_path())
    )
    sampled = sample_per_group(labelled, ["classname"], "image_id", draws, seed)
    return sampled.select("classname", "draw", "image_id", "path")


@job
def image_grey_sample(
    spark: SparkSession, source: str, share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Estimate the proportion of greyscale images from a random sample of the readable ones (half by default)."""
    images = repartition_small_scan(read_photos(spark, source)).filter(is_valid_image())
    is_sampled = exact_sample(
        materialize(images.select("image_id")), "image_id", share, seed, rounding=round
    )
    flagged = images.withColumns(
        {"sampled": is_sampled, "pixels": when(is_sampled, col("pixels"))}
    )
    grey_flags = materialize(
        color_statistics(flagged, ["image_id", "sampled"]).select(
            "image_id", "sampled", "is_grey"
        )
    )
    return with_group_aggregates(
        grey_flags, grey_share=avg(col("is_grey").cast("double"))
    )


@job
def image_channel_histograms(
    spark: SparkSession, source: str, bins: int = 255
) -> DataFrame:
    """Compute an intensity histogram for each colour channel of every image."""
    return channel_histograms(
        repartition_small_scan(read_photos(spark, source)), ["image_id"], bins
    )


@job
def class_color_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean grey level, hue, saturation and value over all pixels of each class."""
    return color_profile(
        repartition_small_scan(read_photos(spark, source)).filter(
            isnotnull("classname")
        ),
        ["classname"],
    )


@job
def driver_image_survey(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each image's path, resolution, greyscale flag, channel intensities and dominant colour.

    Writes that table, the missing values per column, the counts per class and per resolution, the
    proportion of greyscale images and the dominant colours per class.
    """
    output_dir = output_folder(spark, output, "driver_image_survey")
    images = read_photos(spark, source)
    # Profile the sizes of the two large columns instead of their contents, so they are read only once.
    size_cols = {
        "pixel_bytes": octet_length("pixels"),
        "feature_values": array_size("feature_map"),
    }
    enriched = (
        repartition_small_scan(images)
        .withColumns(size_cols)
        .select("*", _image_path(), _pixel_count(), is_valid_image().alias("readable"))
    )
    metadata_cols = ["img", "classname", "height", "width", "channels", *size_cols]
    color_stats = color_statistics(
        enriched, ["image_id", "path", "dimension", "readable", *metadata_cols]
    )
    profiles = write_table(color_stats, f"{output_dir}/images")
    readable = profiles.filter("readable")
    summaries = {
        "missing_values": profile_missing_values(
            profiles.select("image_id", *metadata_cols).toDF(*images.columns)
        ).drop("data_type"),
        "class_balance": _class_balance(profiles),
        "resolutions": profiles.groupBy("height", "width").agg(
            count("*").alias("images")
        ),
        "grey_share": readable.agg(
            avg(col("is_grey").cast("double")).alias("grey_share")
        ),
        "dominant_colors": readable.groupBy("classname", "dominant").agg(
            count("*").alias("images")
        ),
    }
    write_tables(spark, output_dir, summaries)
    return profiles.drop(*metadata_cols)
