"""Funnel analysis from milestone dates. A stage is reached when its date is non-null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from assayer.functions.columns import columns_by_name, all_of, named


def _stage_conditions(milestones: Sequence[str], strict: bool) -> list[Column]:
    has_date = [named(milestone).isNotNull() for milestone in milestones]
    return (
        [all_of(has_date[: stage + 1]) for stage in range(len(has_date))]
        if strict
        else has_date
    )


def with_stage_flags(
    df: DataFrame, stages: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Add a 0/1 flag per stage. `stages` maps flag names to milestone columns, in funnel order.

    With `strict`, a stage counts only if all earlier stages were reached too.
    """
    conditions = _stage_conditions(list(stages.values()), strict)
    return df.withColumns(
        {
            flag: condition.cast("int")
            for flag, condition in zip(stages, conditions, strict=True)
        }
    )


def funnel_counts(
    df: DataFrame, milestones: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the group `total`, reached counts and strict conversion rate for each group and one-based stage."""
    reached_counts = [
        count_if(condition) for condition in _stage_conditions(milestones, strict=False)
    ]
    strict_counts = [
        count("*"),
        *[
            count_if(condition)
            for condition in _stage_conditions(milestones, strict=True)
        ],
    ]
    stages = [
        struct(
            lit(stage).alias("stage"),
            strict_counts[0].alias("total"),
            reached_count.alias("reached"),
            strict_counts[stage].alias("reached_strict"),
            try_divide(strict_counts[stage], strict_counts[stage - 1]).alias(
                "conversion"
            ),
        )
        for stage, reached_count in enumerate(reached_counts, start=1)
    ]
    counts_df = df.groupBy(*columns_by_name(by)).agg(array(*stages).alias("_stages"))
    return counts_df.select(*columns_by_name(by), inline("_stages"))
