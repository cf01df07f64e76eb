"""Test that each pipeline stage removes only its injected junk or duplicates, even after executor loss."""

import pandas as pd
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from assayer import workspace
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import with_executor_loss, stored

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def _write_source(spark, folder, rows, labels):
    metadata = {
        "lang": lit(None).cast("string"),
        "source": lit("test"),
        "n_chars": length("text").cast("long"),
    }
    docs = documents(spark, rows).withColumns(
        {**metadata, "probabilities": lit(0), "n_removed": lit("extra")}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    pd.DataFrame(labels, columns=["doc_id", "quality"], dtype="int64").to_parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_removes_junk_and_duplicates_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean = {
        i: f"{generate_text(i, 90)}\n{generate_text(-i - 0.5, 40)}" for i in range(40)
    }
    # Generate synthetic low-quality documents and duplicated content.
    junk = {
        100 + i: generate_text(f"junk {i}", 80).upper().replace(" ", "!! ")
        for i in range(20)
    }
    footer = "\n".join(generate_text(f"footer {line}", 3) for line in range(30))
    passage = generate_text("passage", 50)
    duplicates = {
        200: f"{generate_text(200, 200)}\n{footer}",
        201: f"{generate_text(201, 200)}\n{footer}",
        202: clean[0],
    }
    duplicates |= {
        203: clean[1] + " more",
        204: f"{generate_text(204, 99)} {passage}",
        205: f"{passage} {generate_text(205, 99)}",
    }
    labels = [(doc_id, int(doc_id < 100)) for doc_id in [*range(30), *range(100, 112)]]
    source = _write_source(spark, tmp_path, (clean | junk | duplicates).items(), labels)
    monkeypatch.setattr(
        workspace, "as_table", with_executor_loss(spark, workspace.as_table)
    )

    packed_df = corpus_pipeline.run(spark, source, f"{tmp_path}/out")
    tables = [stored(tmp_path / "out", name) for name in STAGE_NAMES[:-1]]
    filtered, line_deduped, near_deduped, final = [
        {row["doc_id"]: row["text"] for row in table} for table in tables
    ]
    assert filtered == clean | duplicates
    assert filtered.keys() - line_deduped.keys() == {202} and [
        key for key in line_deduped if line_deduped[key] != filtered[key]
    ] == [201]
    assert near_deduped == {
        key: text for key, text in line_deduped.items() if key != 203
    }
    assert final == near_deduped | {205: generate_text(205, 99)}
    assert all(
        list(row) == corpus_pipeline.COLUMNS and row["n_chars"] == len(row["text"])
        for row in sum(tables, [])
    )
    assert sorted(row.doc_id for row in packed_df.collect()) == sorted(final)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, _write_source(spark, tmp_path, rows, []))
    packed_ids = [row.doc_id for row in packed_df.where("piece = 0").collect()]
    assert sorted(packed_ids, key=str) == sorted(
        {doc_id for doc_id, _ in rows} - {2**63 - 1}, key=str
    )
