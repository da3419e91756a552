"""Queries that run each operator with its production settings, given a Spark session and a data directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmill.frames import with_optimiser_barrier
from fundmill.llm import secret_scan
from fundmill.llm.columns import text_or_empty
from fundmill.llm.decontamination import find_leaks
from fundmill.llm.embedding_dedup import find_near_duplicate_vectors
from fundmill.llm.language import fit_language_model
from fundmill.llm.near_dedup import find_near_duplicates
from fundmill.llm.packing import pack_documents
from fundmill.llm.pii import pseudonymise
from fundmill.llm.quality import QualityModel, fit_quality_model
from fundmill.llm.rows import in_fold
from fundmill.llm.tokens import read_tokenizer
from fundmill.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    classify_urls,
    generate_weak_labels,
)
from fundmill.sources.tables import read_input

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
PSEUDONYM_KEY_SETTING = "spark.fundmill.pseudonym.secret"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts, a digest of its full known-pattern match spans, and all secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def count_kind(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    full_matches = with_optimiser_barrier(
        secret_scan.expand_to_full_matches(text_or_empty("text"), F.col("values"))
    )
    secrets_df = secret_scan.find_secrets(
        _texts(spark, data_dir), name="values"
    ).withColumn("secrets", full_matches)
    return secrets_df.select(
        "doc_id",
        *map(count_kind, secret_scan.SECRET_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_kind(secret_scan.RANDOM_KIND),
        F.size(F.array_remove("secrets.looks_random", False))
        .cast("long")
        .alias("n_looking_random"),
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the pieces with their token ids and checksums."""
    pieces = pack_documents(docs, read_tokenizer(TOKENIZER_FILE, tokenizer_dir), END_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in a training sequence and a checksum of its token ids."""
    return build_packed_pieces(_texts(spark, data_dir), tokenizer_dir).drop("ids")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans, excluding a 25% holdout from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    labelled_df = fit_language_model(docs.filter(~held_out)).label(
        docs.select("doc_id", "text")
    )
    predicted_lang = F.col("language.lang").alias("lang_pred")
    return labelled_df.select(
        "doc_id",
        held_out.alias("held_out"),
        predicted_lang,
        "language.score",
        "language.spans",
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by benchmark items, with the location, item and similarity of each match."""
    leaks_df = find_leaks(
        _texts(spark, data_dir), read_input(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_leaks",
        "leaks",
    )


def dedup_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, connected component and keep flag."""
    return find_near_duplicate_vectors(read_input(spark, data_dir, "embeddings"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to trees trained on weak labels."""
    pages = read_input(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, fit_url_model(generate_weak_labels(pages, URL_RULES))
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key. If unset, warn and fall back to a non-secret key for trial runs."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can undo the pseudonyms.", PSEUDONYM_KEY_SETTING
    )
    return "public key for trial runs"


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and the spans of the replaced PII."""
    pseudonymised_df = pseudonymise(
        _texts(spark, data_dir), get_pseudonym_key(spark), spans="spans"
    )
    return pseudonymised_df.selectExpr(
        "doc_id", "text", "bigint(size(spans)) AS n_replaced", "spans"
    )


def dedup_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (5-word shingles, 75% similarity) and keep flag."""
    return find_near_duplicates(_texts(spark, data_dir))


def _is_quality_holdout() -> Column:
    return in_fold("doc_id", 5, 0)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on ``docs`` and the labels in ``data_dir``, excluding the 20% holdout."""
    return fit_quality_model(
        docs,
        read_input(docs.sparkSession, data_dir, "labels").filter(
            ~_is_quality_holdout()
        ),
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and matching rules."""
    docs = _texts(spark, data_dir)
    scored_df = train_quality_model(docs, data_dir).score(docs)
    predicted = (
        (F.col("quality.score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    held_out = _is_quality_holdout().alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "quality.score", predicted, "quality.rules"
    )
