"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("item", 40)
CLEAN_DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(100)]
TOXIC_DOCS = [(doc_id, f"{generate_text(doc_id)} grumph") for doc_id in range(100, 130)]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, CLEAN_DOCS[1][1].replace("\n", "  "))]
CONTAMINATED_DOC = (300, f"{generate_text(300)} {BENCHMARK_ITEM.replace(' ', ', ')}")
PII_DOC = (400, f"{generate_text(400)} Mr. Li has jo@example.com")


def write_tables(spark, data_dir, rows) -> str:
    labels = [
        (doc_id, 1, int(doc_id >= 100)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS[:20]
    ]
    tables = {
        "documents": with_conflicting_columns(
            make_documents_df(spark, rows)
        ).withColumn("n_chars", length("text").cast("long")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        PII_DOC,
        *EDGE_CASE_ROWS,
    ]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    corpus_pipeline.main([data_dir, f"{data_dir}/out"])
    return {
        "input": spark.read.parquet(f"{data_dir}/documents.parquet"),
        **{
            name: spark.read.parquet(f"{data_dir}/out/{name}")
            for name, _ in corpus_pipeline.STAGES
        },
    }


def get_dropped_rows(before_df, after_df) -> list[tuple]:
    return sorted_tuples(row[:2] for row in before_df.exceptAll(after_df).collect())


def test_each_stage_affects_only_its_target_rows(stages):
    raw_df, filtered_df, deduplicated_df, decontaminated_df, pseudonymized_df, _ = (
        stages.values()
    )
    edge_case_duplicates = [
        (-1, None),
        (-2, ""),
        (None, None),
        (-7, generate_text("repeated row")),
    ]
    assert get_dropped_rows(raw_df, filtered_df) == sorted_tuples(TOXIC_DOCS)
    assert get_dropped_rows(filtered_df, deduplicated_df) == sorted_tuples(
        DUPLICATE_DOCS + edge_case_duplicates
    )
    assert get_dropped_rows(deduplicated_df, decontaminated_df) == [CONTAMINATED_DOC]
    assert get_dropped_rows(decontaminated_df, pseudonymized_df) == [PII_DOC]
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == decontaminated_df.dtypes
        == pseudonymized_df.dtypes
        == raw_df.dtypes
    )


def test_replaces_pii_and_packs_all_remaining_documents(stages):
    row = stages["personal_data"].filter("doc_id = 400").first()
    assert (
        row.n_chars == len(row.text) > len(PII_DOC[1]) and "jo@example" not in row.text
    )
    packed_ids = stages["packing"].filter("piece = 0").select("doc_id").collect()
    assert sorted_tuples(packed_ids) == sorted_tuples(
        stages["personal_data"].select("doc_id").collect()
    )


def test_empty_input_produces_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
