"""Write a stage's output tables and summary reports."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.files import write_json
from fundmill.frames import run_concurrently
from fundmill.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputSpec:
    """Specification of an output table that a stage derives from its input.

    Attributes:
        build: Transforms the input DataFrame into the output table.
        needs: Required input columns. The table is skipped if any is missing.
        order: Columns to sort by before writing; a leading ``-`` means descending.
        needs_some: Additional input columns, of which ``at_least`` must be present.
    """

    build: Callable[[DataFrame], DataFrame]
    needs: Collection[str] = ()
    order: Sequence[str] = ()
    needs_some: Collection[str] = ()
    at_least: int = 0

    def is_possible(self, columns: Collection[str]) -> bool:
        """Return whether ``columns`` satisfies this output's column requirements."""
        return (
            set(self.needs) <= set(columns)
            and len(set(self.needs_some) & set(columns)) >= self.at_least
        )


def write_outputs(
    source: DataFrame,
    outputs: Mapping[str, OutputSpec],
    folder: str,
    file_format: str = "csv",
) -> list[str]:
    """Concurrently write each output whose required columns exist to ``<folder>/<name>``, and return their names."""

    def write_output(name: str) -> None:
        table = outputs[name].build(source)
        sort_columns = [
            F.desc(column[1:]) if column.startswith("-") else column
            for column in outputs[name].order
        ]
        write_table(
            table.orderBy(*sort_columns) if sort_columns else table,
            f"{folder}/{name}",
            file_format,
        )

    buildable_names = [
        name for name, spec in outputs.items() if spec.is_possible(source.columns)
    ]
    for name in outputs:
        if name not in buildable_names:
            log.warning("Skipping %s: the input lacks its columns", name)
    run_concurrently(
        source.sparkSession, *(partial(write_output, name) for name in buildable_names)
    )
    return buildable_names


def report(df: DataFrame, output_dir: str, name: str) -> None:
    """Collect a small DataFrame, log its rows, and write them to ``<output_dir>/run_log/<name>.json``."""
    rows = [row.asDict() for row in df.collect()]
    for row in rows:
        log.info("%s: %s", name, row)
    write_json(df.sparkSession, f"{output_dir}/run_log/{name}.json", rows)
