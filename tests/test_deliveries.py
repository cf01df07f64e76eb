"""Test that saved models score delivered files without retraining."""

from collections import Counter

import pandas as pd
from assayer.plans.wines.deliveries import wine_delivery_scoring
from assayer.plans.wines.quality import wine_naive_bayes, wine_softmax
from assayer.sources.schemas import WINE_MEASUREMENTS
from tests.support import (
    assert_same_rows,
    read_rows,
    stored,
    table_to_tuples,
    write_source,
)


def test_delivery_predictions_match_source_table_predictions(spark, medium, tmp_path):
    wines = read_rows(medium, "wines")
    features_df = (
        pd.DataFrame(wines).set_index("wine_id")[list(WINE_MEASUREMENTS)].dropna()
    )
    lines = [
        ",".join([f'"{wine_id}"', *[f"{value:.9f}" for value in values]])
        for wine_id, *values in features_df.itertuples()
    ]
    valid_lines = [
        f"{line},{quality}"
        for line, quality in zip(
            lines, ["3", "7", "5.5", "11", "NA", ""] * 20, strict=False
        )
    ]
    invalid_lines = [
        lines[0],
        f"{lines[0]},5,5",
        lines[0].rpartition(",")[0] + ",<0.01,5",
    ]
    files = [
        {
            "file_path": "wines/new.csv",
            "content": "\r\n".join(
                ["header", *valid_lines, valid_lines[0], *invalid_lines]
            ).encode(),
        }
    ]
    source = write_source(tmp_path / "in", wines=wines, data_files=files)
    scored_df = wine_delivery_scoring(spark, source, str(tmp_path))
    assert Counter(row.band for row in scored_df.collect()) == {
        "1": 4 * 21,
        "3": 4 * 20,
        None: 4 * 80,
    }
    assert sorted(
        row["line"] for row in stored(tmp_path, "delivered_wines/status=rejected")
    ) == sorted(invalid_lines)
    for model_name, job in {
        "logistic": wine_softmax,
        "naive_bayes": wine_naive_bayes,
    }.items():
        expected = {
            str(row.wine_id): row.prediction for row in job(spark, source).collect()
        }
        assert all(
            row.prediction == expected[row.row_index]
            for row in scored_df.collect()
            if row.model_name == model_name
        )
    files_only_source = write_source(tmp_path / "later", data_files=files)
    assert_same_rows(
        wine_delivery_scoring(spark, files_only_source, models=f"{tmp_path}/models"),
        table_to_tuples(scored_df),
    )
