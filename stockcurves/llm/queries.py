"""Predefined corpus queries. Each takes a SparkSession and the directory of input tables.

The tables are ``documents``, ``pages``, ``embeddings`` (``vec_id``, ``embedding``), ``benchmark``
(``item_id``, ``text``) and ``labels`` (``doc_id``, and ``quality`` and ``toxic`` as 0 or 1).
Queries that write output use a new directory under the cluster's shared work directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_extract,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from stockcurves.llm import (
    decontamination,
    exact_duplicates,
    html_templates,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    token_store,
    toxicity,
    url_filter,
    whitening,
)
from stockcurves.llm.documents import text_or_empty
from stockcurves.llm.url_filter import ListedRule
from stockcurves.workspace import materialize, new_work_path

EOS_TOKEN_ID = 2
NUM_SHARDS = 8
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
COMPONENTS = 4
STEPS_PER_UNIT = 256
URL_RULES = (
    ListedRule("allow", "com", "/"),
    ListedRule("block", "example.com", "/en/"),
    ListedRule("allow", "www.example.com", "/en/"),
    ListedRule("block", "net", "/es/"),
    ListedRule("block", "net", "/fr/"),
)

# Spark redacts configs with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.stockcurves.surrogate.secret"
_TEST_KEY = "a published key, for trials only"

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for PII surrogates, or a public test-only key if unset."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so surrogates use a published key", SURROGATE_KEY_SETTING
        )
    return (key or _TEST_KEY).encode()


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train the toxicity severity model on the labelled documents in ``data_dir``."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ["documents", "labels"]
    )
    return toxicity.fit_severity_from_flags(docs, labels)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document copies a benchmark item, along with its closest match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ["documents", "benchmark"]
    )
    return decontamination.contamination_report(docs, benchmark)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's sequences into token-budget batches, minimizing padding."""
    return packing.pack_documents(read_corpus_table(spark, data_dir, "documents"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read them back and return a checksum for each."""
    path = new_work_path(spark, "token-store")
    token_store.write_token_store(
        read_corpus_table(spark, data_dir, "documents"), path, EOS_TOKEN_ID
    )
    return token_store.read_token_store(spark, path, packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
        "stored_bytes",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template boilerplate."""
    return html_templates.extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by surrogates, along with their spans."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = pii.replace_pii(
        docs, get_surrogate_key(spark), spans_column="surrogates"
    )
    return replaced.withColumn("n_replaced", size("surrogates"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity and flag whether it is toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_severity_model(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL using ``URL_RULES``, falling back to rules mined from the labels.

    Pages join to labels on the document id at the end of the URL path. A page is marked ``bad`` if
    that document is toxic or low quality.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ["pages", "labels"]
    )
    url_doc_id = regexp_extract(
        "url", r"^[^?#]*/(\d+)(?:/|\.\w+)?(?:[?#]|$)", 1
    ).try_cast("long")
    labelled_urls = (
        pages.select("url", url_doc_id.alias("doc_id"))
        .join(labels.selectExpr("doc_id", "toxic = 1 OR quality = 0 AS bad"), "doc_id")
        .select("url", "bad")
    )
    return url_filter.classify_urls(
        pages, url_filter.mine_url_rules(labelled_urls), URL_RULES
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the quality ledger and evaluate each document against the standard policy."""
    ledger = materialize(
        quality.build_quality_ledger(read_corpus_table(spark, data_dir, "documents"))
    )
    return quality.apply_policy(ledger, quality.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.passes_policy(ledger, quality.BASE_POLICY)).alias("base_failed"),
        "kept",
        "policy",
        "failures",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words each policy would recover by dropping each of its rules."""
    ledger = quality.build_quality_ledger(
        read_corpus_table(spark, data_dir, "documents")
    )
    return quality.rule_ablations(ledger)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shuffled documents to shards of equal row counts and return their assignments."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, new_work_path(spark, "shards"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding by rounding down and return its leading whitened components.

    ``n`` is the number of distinct quantized vectors. ``deviation`` is a vector's squared distance
    from their mean, times ``n`` squared. It is an integer, or null on 64-bit overflow.
    """
    valid_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        whitening.is_valid_vector("embedding")
    )
    quantized_col = transform(
        "embedding", lambda x: floor(STEPS_PER_UNIT * x.cast("double"))
    )
    quantized_df = valid_df.select("vec_id", quantized_col.alias("steps"))
    vectors = whitening.distinct_valid_vectors(quantized_df, "steps")
    model = whitening.fit_whitening(vectors, COMPONENTS)

    by_dimension = vectors.select(posexplode("vector")).groupBy("pos")
    totals = sorted(by_dimension.agg(try_sum("col"), count("*").alias("n")).collect())
    n = lit(totals[0].n if totals else 0).cast("long")
    sums = lit([total for _, total, _ in totals]).cast("array<long>")
    scaled_diffs = zip_with(
        "steps", sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    whitened = whitening.whiten(
        quantized_df.withColumn("deviation", deviation), model, "steps"
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, report the row kept from its duplicate group, ignoring whitespace."""
    digest = sha2(exact_duplicates.without_white_space(text_or_empty()), 256)
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = exact_duplicates.exact_duplicate_groups(
        docs.withColumn("text_sha256", digest)
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
