"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, pseudonymise and pack."""

import argparse
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession

from fundmill.files import fingerprint_path, read_json, write_json
from fundmill.llm.decontamination import drop_leaks
from fundmill.llm.near_dedup import drop_near_duplicates
from fundmill.llm.pii import pseudonymise
from fundmill.llm.queries import (
    QUALITY_THRESHOLD,
    build_packed_pieces,
    get_pseudonym_key,
    train_quality_model,
)
from fundmill.scratch import scratch_path, scratch_scope
from fundmill.session import build_session
from fundmill.sources.tables import input_path, read_input, read_table, write_table

log = logging.getLogger("fundmill.corpus")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents. Null text is treated as empty; without labels, all rows are kept."""
    return train_quality_model(docs, sf_dir).keep(docs, QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep the smallest id per near-duplicate group. Texts without words are never grouped."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere in their text. Null and empty texts are kept."""
    return drop_leaks(docs, read_input(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms, preserving row count, nulls and text length."""
    return pseudonymise(docs, get_pseudonym_key(spark))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per training sequence segment. Null or empty text yields only the end token."""
    return build_packed_pieces(docs)


# Every stage processes the full text and maps empty input to empty output. All but the last preserve the input columns.
STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each result as Parquet.

    With ``output_dir``, each stage's table is saved there under the stage name, and an interrupted run
    resumes from the first incomplete stage provided the input tables and the pseudonym key are
    unchanged. Without it, only the final table is retained, in scratch space.
    """
    if output_dir:
        return _run_stages(
            spark, sf_dir, [f"{output_dir}/{name}" for name, _ in STAGES]
        )
    result_path = scratch_path(spark, "sequences")
    with scratch_scope(spark):
        return _run_stages(
            spark,
            sf_dir,
            [*(scratch_path(spark, name) for name, _ in STAGES[:-1]), result_path],
        )


def _run_stages(spark: SparkSession, sf_dir: str, paths: list[str]) -> DataFrame:
    fingerprints = [
        fingerprint_path(spark, input_path(spark, sf_dir, name))
        for name in ("documents", "labels", "benchmark")
    ]
    fingerprints.append(
        hashlib.sha256(f"resume:{get_pseudonym_key(spark)}".encode()).hexdigest()[:8]
    )
    docs = read_input(spark, sf_dir, "documents")
    is_up_to_date = True
    for (name, stage), path in zip(STAGES, paths, strict=True):
        is_up_to_date = (
            is_up_to_date
            and read_json(spark, f"{path}/_built_from.json") == fingerprints
        )
        if not is_up_to_date:
            with scratch_scope(spark):
                write_table(stage(spark, docs, sf_dir), path)
            write_json(spark, f"{path}/_built_from.json", fingerprints)
        docs = read_table(spark, path)
        log.info("Stage %s %s", name, "is up to date" if is_up_to_date else "is done")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of every stage"
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), options.data, options.output)


if __name__ == "__main__":
    main()
