"""Funnel analysis of leads from inquiry to enrolment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from assayer.catalog import job
from assayer.operators.funnel import funnel_counts, with_stage_flags
from assayer.operators.joins import latest_per_key
from assayer.sources.delimited import write_csv
from assayer.sources.tables import read_table
from assayer.streaming.feeds import read_table_stream
from assayer.streaming.upserts import upsert_latest
from assayer.workspace import output_folder

# Maps each stage's flag column to the date column it is derived from, in funnel order.
STAGES = {
    "flag_inquiry": "date_inq",
    "flag_app_create": "application_create_date",
    "flag_app_submit": "application_submit_date",
    "flag_app_decided": "application_decision_date",
    "flag_enrolled": "enrolled_date",
}
_LEAD = "crm_reference_id"
_EXPORTED = "exported_at"


def _with_funnel_flags(leads: DataFrame, strict: bool = False) -> DataFrame:
    return with_stage_flags(
        leads.withColumnRenamed("started_classes", "class_starts"), STAGES, strict
    )


@job
def lead_funnel_export(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Export every lead row to CSV with its stage flags, excluding tracking and demographic columns.

    The file's first column is a unique row ID. Returns the other columns as read back from the CSV.
    """
    flagged = _with_funnel_flags(read_table(spark, source, "leads"), strict)
    indexed = flagged.select(monotonically_increasing_id().alias("row_number"), "*")
    return write_csv(
        indexed, f"{output_folder(spark, output, 'lead_funnel_export')}/funnel"
    ).drop("row_number")


@job
def lead_strict_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Compute raw and strict (no skipped stages) counts per programme and stage from each lead's latest export."""
    stage_date_cols = list(STAGES.values())
    exports = read_table(spark, source, "leads").select(
        _LEAD, _EXPORTED, "program", *stage_date_cols
    )
    latest_leads = latest_per_key(exports, [_LEAD], [_EXPORTED])
    return funnel_counts(
        latest_leads, stage_date_cols, by=["program"]
    ).withColumnRenamed("total", "leads")


@job
def lead_flags_upsert_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert one row of stage flags per lead from its latest export. Exports may arrive out of order."""
    output_dir = output_folder(spark, output, "lead_flags_upsert_stream")
    exports = read_table_stream(
        spark,
        source,
        "leads",
        [_LEAD, _EXPORTED, "started_classes", *STAGES.values()],
        output_dir,
    )
    return upsert_latest(
        _with_funnel_flags(exports).drop(*STAGES.values()),
        f"{output_dir}/lead_flags",
        [_LEAD],
        [_EXPORTED],
    )
