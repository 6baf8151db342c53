"""Build training batches from raw documents: filter, deduplicate, decontaminate, replace PII, pack.

Each stage reads the previous stage's output and is materialized before the next one starts.
Null text is treated as empty, and rows with null or duplicate ids are evaluated on their own text.
Extra columns of any name pass through all stages except the last. Empty input yields no batches.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from stockcurves import build_session
from stockcurves.llm import decontamination, packing, pii, queries, simhash, toxicity
from stockcurves.llm.documents import temp_column_name
from stockcurves.workspace import materialize, new_work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_severity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Texts with no words form a single group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the benchmark in ``sf_dir``."""
    return decontamination.decontaminate(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and update ``n_chars`` for the modified documents."""
    spans_col = temp_column_name()
    replaced_df = pii.replace_pii(docs, queries.get_surrogate_key(spark), spans_col)
    if "n_chars" in docs.columns:
        length = when(size(spans_col) > 0, F.length("text")).otherwise(col("n_chars"))
        replaced_df = replaced_df.withColumn("n_chars", length)
    return replaced_df.drop(spans_col)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's sequences to positions in training batches."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is written as Parquet to a new ``<output_dir>/<stage name>`` directory, by default
    under the shared work directory. The batches reference the texts in ``personal_data``.
    """
    output_dir = output_dir or new_work_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    parser.add_argument(
        "--master", help="for example local[*]; leave out under spark-submit"
    )
    options = parser.parse_args(argv)
    run(build_session(options.master), options.tables, options.output)


if __name__ == "__main__":
    main()
