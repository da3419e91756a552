"""Tests for CSV I/O, stored tables and scratch space. Edge-case and malformed file contents are synthetic."""

import csv
import io
import math
import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundmill.errors import MissingInputError
from fundmill.frames import run_concurrently, create_local_df
from fundmill.functions.csv_fields import MISSING_MARKERS
from fundmill.plans import marts, scoring
from fundmill.scratch import materialise, scratch_path, scratch_scope
from fundmill.sources import quoted_lines
from fundmill.sources.deliveries import read_delivery
from fundmill.sources.keyed_table import KeyedTable
from fundmill.sources.tables import read_table, write_and_read_back, write_table
from tests.helpers import physical_plan, rows
from tests.made_up import EDGE_CASE_TEXTS


@pytest.mark.parametrize("tables", ["sample", "awkward", "extreme", "empty"])
def test_fund_list_round_trips_through_csv(answers, folders, tables):
    def normalise(value):
        return (
            None
            if value in MISSING_MARKERS
            or (isinstance(value, float) and not math.isfinite(value))
            else value
        )

    source = pq.read_table(f"{folders[tables]}/funds_raw.parquet").sort_by("fund_key")
    actual = answers.table(tables, "csv_round_trip").sort_by("fund_key")
    assert actual.schema.types == source.schema.types
    assert actual.to_pydict() == {
        name: list(map(normalise, values))
        for name, values in source.to_pydict().items()
    }


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.text('a,"\\# \t\n\r\0\x1f\x85\N{BYTE ORDER MARK}', max_size=5),
        min_size=40,
    )
)
@example(texts=[None, *EDGE_CASE_TEXTS, '""', '"', "\0", '"\0', "\r", "x" * 3_000_000])
def test_arbitrary_text_round_trips_through_csv_and_matches_stdlib_reader(
    spark, tmp_path_factory, texts
):
    records = [(text, number, text) for number, text in enumerate(texts)]
    path = tmp_path_factory.mktemp("csv")
    df = create_local_df(spark, records, "first string, number int, last string")
    assert rows(write_and_read_back(df, str(path), "csv")) == rows(df)
    csv.field_size_limit(10_000_000)
    parts = [
        io.StringIO(part.read_bytes().decode(), newline="")
        for part in sorted(path.glob("part-*"))
    ]
    parsed_rows = [row for part in parts for row in csv.DictReader(part)]
    assert [(row["first"], row["last"]) for row in parsed_rows] == [
        (text or "",) * 2 for text in texts
    ]


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, settings):
    many_lines = [f"line {number}" if number % 9 else "" for number in range(1, 400)]
    files = {"big list+1 %.csv": many_lines, "é.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    settings("spark.sql.files.maxPartitionBytes", 500)
    settings("spark.sql.files.openCostInBytes", 0)
    expected = [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, start=1)
    ]
    assert rows(read_delivery(spark, str(tmp_path))) == sorted(expected, key=repr)


def parse_records_sequentially(lines: list[str], width: int) -> list[tuple[int, str]]:
    """Return the starting line number and text of each record, using a sequential reference parser."""

    def count_fields(text: str) -> float:
        unquoted = re.sub(
            r'(?:\A|(?<=,))"(?:[^"]|"")*+"(?=,|\Z)', "", text.removesuffix("\r")
        )
        return math.inf if '"' in unquoted else unquoted.count(",") + 1

    records, start = [], 0
    while start < len(lines):
        end_indices = (
            end
            for end in range(start, len(lines))
            if "".join(lines[start : end + 1]).count('"') % 2 == 0
        )
        span = lines[start : next(end_indices, start) + 1]
        if width in map(count_fields, span) or count_fields("\n".join(span)) > width:
            span = span[:1]
        records.append((start + 1, "\n".join(span).removesuffix("\r")))
        start += len(span)
    return records


def test_parallel_multiline_parsing_matches_sequential_parser(
    spark, tmp_path, settings, monkeypatch
):
    fragments = [
        '1,"a',
        'b",2',
        '",3',
        '"',
        'x","y',
        "plain",
        "",
        'say ""hi""',
        "1,2,3",
        '"0","0"',
        'a"b',
        '",1,2,3',
    ]
    rng = random.Random(4)
    lines = [
        "a,b,c",
        *(rng.choice(fragments) + rng.choice(["", "", "\r"]) for _ in range(3000)),
        "last",
    ]
    (tmp_path / "list.csv").write_bytes("\n".join(lines).encode())
    settings("spark.sql.files.maxPartitionBytes", 2000)
    monkeypatch.setattr(quoted_lines, "STRETCH_LINES", 4)
    delivery_df = read_delivery(spark, str(tmp_path / "list.csv"))
    expected = parse_records_sequentially(lines, width=3)
    assert (
        sorted(delivery_df.drop("file_name").collect()) == expected
        and len(expected) < 2700
    )
    assert len(delivery_df.inputFiles()) > 8


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert notes.read_text() == "keep"


def test_read_table_rejects_partially_written_table(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "half"))
    (tmp_path / "half" / "_table.json").write_text('{"format": "parq')
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path / "half"))


def test_materialise_writes_to_checkpoint_dir(spark):
    (path,) = materialise(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(path.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialise(spark.range(1))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialise(spark.range(1)))
        inner_files = [
            Path(path.removeprefix("file:")) for path in inner_df.inputFiles()
        ]
        assert inner_files and all(path.exists() for path in inner_files)
    assert not any(path.exists() for path in inner_files)
    assert rows(outer_df) == [(0,)]


@pytest.mark.parametrize(
    ("query", "left"),
    [(scoring.top_funds, 0), (marts.agg_sebi_risk, 0), (marts.dim_amc, 1)],
)
def test_query_with_small_result_deletes_materialised_funds(
    spark, folders, query, left
):
    with scratch_scope(spark):
        scope_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
        assert query(spark, folders["sample"]).count() > 0
        assert len(list(scope_dir.iterdir())) == left


def test_lookup_pushes_down_key_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(-500, 500), 0)
    matched_df = table.lookup(
        create_local_df(spark, [(-400,), (7,), (2**63 - 1,)], "id long"), before=1
    )
    assert rows(matched_df) == [(-400,), (7,)]
    assert "GreaterThanOrEqual(id,-400)" in physical_plan(matched_df)


@pytest.mark.parametrize(
    ("untouched_rows", "compacted_as"), [(0, "snapshot"), (20_000, "merged")]
)
def test_keyed_table_matches_dict_model_across_compactions(
    spark, tmp_path, untouched_rows, compacted_as
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    model = {key: f"first {key}" for key in range(untouched_rows)}
    if model:
        table.replace(create_local_df(spark, model.items(), "key int, value string"), 0)
    batches = [
        {1: "a", 2: "b"},
        {1: None, 3: "c"},
        {1: "d"},
        {2: None, 9: None},
        {3: "e"},
        {2: "f"},
    ]
    for version, batch in enumerate(batches, start=1):
        batch_df = create_local_df(spark, batch.items(), "key int, value string")
        table.upsert(batch_df, version, delete_where=F.col("value").isNull())
        if model:
            assert dict(table.lookup(batch_df, before=version).collect()) == {
                k: model[k] for k in batch if k in model
            }
        model = {key: value for key, value in (model | batch).items() if value}
        assert sorted(table.read().collect()) == sorted(model.items())
    assert table.superseded() and (tmp_path / f"0000000006-{compacted_as}").is_dir()
    assert not any(
        Path(folder).name in path
        for folder in table.superseded()
        for path in table.read().inputFiles()
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2), 0)
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"), 1
        )
    assert (table.version, rows(table.read())) == (0, [(0,), (1,)])
