import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    collect_column_by_id,
    documents,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import ITEM_SCHEMA, QUESTION, WALK_TEMPLATE
from tests.llm.test_quality import LABEL_SCHEMA, generate_menu_text

SHARED_PASSAGE = generate_prose(50, 70)
CLEAN_DOCS = {i: generate_prose(100 + i, 150) for i in range(30)} | {
    30: f"{generate_prose(30, 60)} <{SHARED_PASSAGE}>"
}
LOW_QUALITY_DOCS = {40 + i: generate_menu_text(i, 90) for i in range(20)} | {
    60: "too short",
    61: None,
    62: "again " * 90,
}
DUPLICATE_DOCS = {70: CLEAN_DOCS[1], 71: CLEAN_DOCS[2].replace(" ", "  ")}
REPEATED_PASSAGE_DOCS = {
    80: f"{generate_prose(80, 60)} [{SHARED_PASSAGE}] {generate_prose(81, 60)}"
}
SUBSTRING_DOCS = {81: CLEAN_DOCS[3][200:700]}
CONTAMINATED_DOCS = {
    90: f"{generate_prose(90, 60)} {WALK_TEMPLATE.format('Ann', 'Bob', 3, 2, 'km', 'Ann')} {generate_prose(91, 60)}"
}


def write_tables(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumns(
        {
            "lang": F.lit("aa"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.expr("bigint(length(text))"),
        }
    )
    labels = [(i, 1) for i in CLEAN_DOCS] + [(i, 0) for i in LOW_QUALITY_DOCS]
    with_conflicting_columns(docs_df, "kept", "removed").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, labels, schema=LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(spark, [(1, QUESTION)], schema=ITEM_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library_ids):
    rows = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | SUBSTRING_DOCS
        | CONTAMINATED_DOCS
    )
    docs_df = input_df = write_tables(spark, tmp_path, rows.items())
    deduplicated_docs = {80: REPEATED_PASSAGE_DOCS[80].replace(SHARED_PASSAGE, "")}
    expected_by_stage = [
        CLEAN_DOCS
        | DUPLICATE_DOCS
        | REPEATED_PASSAGE_DOCS
        | SUBSTRING_DOCS
        | CONTAMINATED_DOCS,
        CLEAN_DOCS | REPEATED_PASSAGE_DOCS | SUBSTRING_DOCS | CONTAMINATED_DOCS,
        CLEAN_DOCS | deduplicated_docs | CONTAMINATED_DOCS,
        CLEAN_DOCS | deduplicated_docs,
    ]
    for (name, stage), expected in zip(
        corpus_pipeline.STAGES, expected_by_stage, strict=False
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert (
            docs_df.schema == input_df.schema
            and collect_column_by_id(docs_df, "text") == expected
        )
        assert docs_df.filter("n_chars <> length(text)").isEmpty()

    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        i: len(library_ids(text)) + 1 for i, text in expected.items()
    }


@pytest.mark.parametrize(
    ("rows", "ids"),
    [([], []), (edge_case_documents(), [-5, 1, 1, 2**62])],
    ids=["empty", "odd"],
)
def test_empty_and_edge_case_tables(spark, tmp_path, rows, ids):
    write_tables(spark, tmp_path, rows)
    first_pieces_df = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0")
    assert sorted(row.doc_id for row in first_pieces_df.collect()) == ids
