"""Tests for streaming jobs under restarts, crashes, late records and duplicates across micro-batches."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundmill.cli import main
from fundmill.plans.inputs import fund_updates, read_raw_funds
from fundmill.plans.streams import stream_fund_master, stream_ingest_csv
from fundmill.sources import keyed_table
from fundmill.streaming import ingest
from fundmill.streaming.catalogue import JOBS
from fundmill.streaming.feeds import read_update_stream
from fundmill.streaming.fund_master import FundMaster
from fundmill.streaming.scoring import LiveTopFunds, UpdateScorer
from fundmill.streaming.totals import AssetsByAmc
from tests.comparison import assert_same_rows, run_reference_sql
from tests.helpers import column, fail_once, make_input_df, rows
from tests.made_up import TABLE_SCHEMAS, make_edge_case_tables, update

HDFS_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)
UPDATE_JOBS = [name for name, job in JOBS.items() if job is not ingest.CsvIngest]


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that adds an update file to the landing directory and returns a stream over all its files."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_updates(*updates: dict):
        table = pa.Table.from_pylist(
            list(updates), pa.schema(TABLE_SCHEMAS["fund_updates"])
        )
        pq.write_table(
            table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )
        return read_update_stream(spark, str(landing_dir), files_per_batch=1)

    return write_updates


@pytest.mark.parametrize("name", UPDATE_JOBS)
def test_mid_batch_crash_does_not_change_result(
    spark, folders, tmp_path, arrive, monkeypatch, name
):
    def create_job():
        job = JOBS[name](spark, str(tmp_path / "job"))
        job.initialise(read_raw_funds(spark, folders["awkward"]))
        return job

    updates = make_edge_case_tables()["fund_updates"][::-1]
    create_job().run(arrive(*updates[::2]))
    stream_df = arrive(*updates[1::2])
    if JOBS[name] is UpdateScorer:
        # This job uses Spark's built-in sinks, so simulate a crash after their writes by deleting the batch commit.
        create_job().run(stream_df)
        commits = list(tmp_path.glob("job/checkpoints/*/commits/*1*"))
        assert commits
        for commit in commits:
            commit.unlink()
    else:
        fail_once(
            monkeypatch,
            keyed_table,
            "write_table",
            when=lambda *_: True,
            after_call=True,
        )
        with pytest.raises(StreamingQueryException, match="went away"):
            create_job().run(stream_df)
    assert_same_rows(
        create_job().run(stream_df).toArrow(),
        run_reference_sql(folders["awkward"], f"stream_{name}"),
    )


@pytest.mark.parametrize("chosen", [None, HDFS_STATE_STORE_PROVIDER])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, tmp_path, arrive, settings, chosen
):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    if chosen:
        settings(config_key, chosen)
    FundMaster(spark, str(tmp_path / "job")).run(arrive(update(1, 1, 1)))
    assert (chosen or "RocksDBStateStoreProvider") in (
        tmp_path / "job/checkpoints/batches/offsets/0"
    ).read_text()
    assert spark.conf.get(config_key, None) == chosen


def test_invalid_updates_are_quarantined(spark, tmp_path, arrive):
    stream_df = arrive(
        update(1, None, 1),
        update(2, 1, None),
        update(3, 1, 1),
        update(4, None, 1, is_closed=True),
        update(5, 1, 1, returns_1yr=1.0),
    )
    scorer = UpdateScorer(spark, str(tmp_path / "scorer"))
    scorer.initialise(
        make_input_df(spark, "funds_raw", [{"fund_key": 1, "returns_1yr": 1.0}])
    )
    assert column(scorer.run(stream_df), "update_id") == [5]
    assert column(
        FundMaster(spark, str(tmp_path / "master")).run(stream_df), "update_count"
    ) == [2]
    for job, expected in {"scorer": [1, 2, 3], "master": [1, 2, 4]}.items():
        assert (
            column(
                spark.read.parquet(f"{tmp_path}/{job}/quarantine"),
                "update_id",
                order="update_id",
            )
            == expected
        )


def test_unchanged_funds_enter_ranking_when_all_top_funds_close(
    spark, tmp_path, arrive
):
    job = LiveTopFunds(spark, str(tmp_path / "job"))
    funds = [{"fund_key": key, "returns_3yr": 200.0 - key} for key in range(130)]
    job.initialise(make_input_df(spark, "funds_raw", funds))
    assert column(job.read(), "fund_key", order="rank") == list(range(50))
    top_df = job.run(
        arrive(*(update(key, key, 1, is_closed=True) for key in range(70)))
    )
    assert column(top_df, "fund_key", order="rank") == list(range(70, 120))


def test_totals_track_amc_change_and_retract_large_value_without_precision_loss(
    spark, tmp_path, arrive
):
    job = AssetsByAmc(spark, str(tmp_path / "job"))
    funds = [
        {"fund_key": 1, "amc_name": "A", "fund_size_cr": 0.1},
        {"fund_key": 2, "amc_name": "B", "fund_size_cr": 5.0},
    ]
    job.initialise(make_input_df(spark, "funds_raw", funds))
    totals_df = job.run(arrive(update(1, 2, 1, amc_name="A", fund_size_cr=1e300)))
    assert rows(totals_df) == [("A", "Unknown", 2, pytest.approx(1e300))]
    assert rows(job.run(arrive(update(2, 2, 2, is_closed=True)))) == [
        ("A", "Unknown", 1, 0.1)
    ]


def test_totals_preserve_precision_of_tiny_values(spark, tmp_path):
    job = AssetsByAmc(spark, str(tmp_path))
    sizes = {"A": 1.2345e-20, "B": 5e-324, "C": -1.7e308}
    funds = [
        {"fund_key": ord(name), "amc_name": name, "fund_size_cr": size}
        for name, size in sizes.items()
    ]
    job.initialise(make_input_df(spark, "funds_raw", funds))
    assert dict(
        job.read().select("amc_name", "total_aum_cr").collect()
    ) == pytest.approx(sizes, rel=1e-12, abs=0)


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    # Synthetic file contents, including the malformed ones.
    files = {
        "a.csv": "Returns 1Yr,SD\n1,2\n1,2\n",
        "b.csv": '"open\n1\n',
        "c.csv": "sd,extra\n7,x\n8,x,y\n",
    }
    landing_dir = tmp_path / "landing"
    job = ingest.CsvIngest(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    for name, content in files.items():
        Path(landing_dir, name).write_text(content)
        funds_df = job.run(job.source(str(landing_dir)))
    assert rows(funds_df.select("file_name", "line_no", "std_dev")) == [
        ("a.csv", 2, 2),
        ("a.csv", 3, 2),
        ("c.csv", 2, 7),
    ]
    assert column(job.quarantined(), "reason", order="file_name") == [
        "misquoted_header",
        "too_many_fields",
    ]


def test_delivery_replay_resumes_without_duplicates(
    spark, folders, tmp_path, monkeypatch
):
    fail_once(
        monkeypatch,
        ingest,
        "ingest_delivery",
        when=lambda lines_df, path: path.endswith("2"),
        after_call=True,
    )
    with pytest.raises(StreamingQueryException, match="went away"):
        stream_ingest_csv(spark, folders["awkward"], str(tmp_path))
    resumed_df = stream_ingest_csv(spark, folders["awkward"], str(tmp_path))
    assert_same_rows(
        resumed_df.toArrow(), run_reference_sql(folders["awkward"], "ingest_fund_csv")
    )


def test_multi_file_feed_is_replayed_in_place(spark, folders, tmp_path):
    fund_updates(spark, folders["awkward"]).repartition(6).write.parquet(
        str(tmp_path / "fund_updates.parquet")
    )
    funds_df = stream_fund_master(spark, str(tmp_path), str(tmp_path / "job"))
    assert_same_rows(
        funds_df.toArrow(), run_reference_sql(folders["awkward"], "stream_fund_master")
    )
    assert FundMaster(spark, str(tmp_path / "job")).table.version == 3
    assert not (tmp_path / "job" / "landing").exists()


def test_cli_runs_stream_only_when_fund_list_is_provided(
    folders, tmp_path, arrive, capsys
):
    arrive(update(1, 99, 1, amc_name="New House"))
    command = [
        "stream",
        "amc_aum",
        "--landing",
        str(tmp_path / "landing"),
        "--output",
        str(tmp_path / "job"),
    ]
    assert main(command) == 1
    assert main([*command, "--data", folders["sparse"]]) == 0
    captured = capsys.readouterr()
    assert "fund list" in captured.err and "New House" in captured.out


def test_long_running_stream_compacts_tables_without_changing_result(
    spark, folders, tmp_path, arrive
):
    updates = make_edge_case_tables()["fund_updates"]
    job = AssetsByAmc(spark, str(tmp_path / "job"))
    job.initialise(read_raw_funds(spark, folders["awkward"]))
    streams = [arrive(*updates[offset::12]) for offset in range(12)]
    assert_same_rows(
        job.run(streams[-1]).toArrow(),
        run_reference_sql(folders["awkward"], "stream_amc_aum"),
    )
    assert job.totals.members.superseded()
