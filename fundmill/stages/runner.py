"""Run the pipeline stages in order, from delivered files to marts and report, resuming after an interruption.

Each stage writes a progress record to ``<output_dir>/progress`` once all its tables are written. The
record holds a fingerprint of the stage's input, so a stage reruns if it did not finish or if its
input has since been rebuilt.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundmill.errors import MissingInputError
from fundmill.files import exists, fingerprint_path, read_json, write_json
from fundmill.schema import LINE_KEY
from fundmill.scratch import materialise, scratch_scope
from fundmill.sources.deliveries import read_delivery
from fundmill.sources.tables import read_table
from fundmill.stages.charts import export_score_charts
from fundmill.stages.cleaning import CLEAN_TABLE, clean_csv_file, clean_delivery
from fundmill.stages.exploration import explore
from fundmill.stages.outputs import report
from fundmill.stages.publishing import export_marts, export_report
from fundmill.stages.scoring import SCORED_TABLE, score_list

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that builds ``output`` from the upstream stage in ``follows``, or from the delivery if None."""

    follows: str | None
    output: str
    run: Callable[[SparkSession, str, str], None]


def _run_clean(spark: SparkSession, source: str, output_dir: str) -> None:
    if source.endswith(".csv"):
        clean_csv_file(spark, source, output_dir)
    elif source.rstrip("/").endswith(".parquet"):
        clean_delivery(spark.read.parquet(source), output_dir)
    else:
        clean_delivery(read_delivery(spark, source), output_dir)


def _read_clean(spark: SparkSession, source: str) -> DataFrame:
    """Read the clean CSV table and materialise it as Parquet for stages that scan it repeatedly."""
    return materialise(read_table(spark, source))


def _run_explore(spark: SparkSession, source: str, output_dir: str) -> None:
    explore(_read_clean(spark, source), f"{output_dir}/exploration")


def _run_score(spark: SparkSession, source: str, output_dir: str) -> None:
    score_list(_read_clean(spark, source), output_dir)


def _run_charts(spark: SparkSession, source: str, output_dir: str) -> None:
    report(export_score_charts(spark, output_dir), output_dir, "charts")


def _run_marts(spark: SparkSession, source: str, output_dir: str) -> None:
    report(
        export_marts(read_table(spark, source), f"{output_dir}/marts", LINE_KEY),
        output_dir,
        "marts",
    )


def _run_report(spark: SparkSession, source: str, output_dir: str) -> None:
    export_report(read_table(spark, source), f"{output_dir}/report", LINE_KEY)


STAGES = {
    "clean": Stage(None, CLEAN_TABLE, _run_clean),
    "explore": Stage("clean", "exploration", _run_explore),
    "score": Stage("clean", SCORED_TABLE, _run_score),
    "charts": Stage("score", "charts", _run_charts),
    "marts": Stage("score", "marts", _run_marts),
    "report": Stage("score", "report", _run_report),
}
FULL_RUN = ("clean", "score", "marts", "report")


def run_stages(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    only: str | None = None,
    through: str = FULL_RUN[-1],
) -> list[str]:
    """Run incomplete or stale stages up to ``through``, or rerun the stage named in ``only``. Return the stages run.

    ``input_path`` is a directory of delivered CSV files or a ``.parquet`` table of their lines, which are
    conformed to the 21-column fund schema. A single ``.csv`` file keeps its own columns.
    """
    if only is not None and only not in STAGES:
        raise ValueError(f"Unknown stage {only!r}; the stages are {list(STAGES)}.")
    executed_stages = []
    for name in [only] if only else FULL_RUN[: FULL_RUN.index(through) + 1]:
        stage = STAGES[name]
        progress_path = _progress_path(output_dir, name)
        fingerprint = _get_input_fingerprint(spark, name, input_path, output_dir)
        progress = read_json(spark, progress_path) or {}
        if (
            not only
            and progress.get("built_from") == fingerprint
            and exists(spark, f"{output_dir}/{stage.output}")
        ):
            log.info("Stage %s is up to date", name)
            continue
        log.info("Running stage %s", name)
        write_json(spark, progress_path, {})
        source = (
            f"{output_dir}/{STAGES[stage.follows].output}"
            if stage.follows
            else input_path
        )
        with scratch_scope(spark):
            stage.run(spark, source, output_dir)
        write_json(
            spark, progress_path, {"built_from": fingerprint, "state": uuid.uuid4().hex}
        )
        executed_stages.append(name)
    return executed_stages


def _progress_path(output_dir: str, stage_name: str) -> str:
    return f"{output_dir}/progress/{stage_name}.json"


def _get_input_fingerprint(
    spark: SparkSession, stage_name: str, input_path: str, output_dir: str
) -> str:
    upstream_stage = STAGES[stage_name].follows
    if upstream_stage is None:
        if not exists(spark, input_path):
            raise MissingInputError(f"There is no delivery at {input_path}.")
        return fingerprint_path(spark, input_path)
    progress = read_json(spark, _progress_path(output_dir, upstream_stage))
    if not progress:
        raise MissingInputError(
            f"Stage {stage_name} needs stage {upstream_stage}, which has not finished in {output_dir}."
        )
    return progress["state"]
