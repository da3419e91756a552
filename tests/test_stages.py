"""Tests for the outputs of pipeline stages and for resuming after a failure."""

import json
import re
from pathlib import Path

import pandas as pd
import pytest

from fundmill.cli import main
from fundmill.clustering.tiers import K_CANDIDATES, Sweep
from fundmill.errors import MissingInputError
from fundmill.frames import create_local_df
from fundmill.operators.cleaning import clean, has_return
from fundmill.plans import clustering, deliveries, marts, scoring
from fundmill.plans.inputs import fund_updates, read_raw_funds
from fundmill.sources.tables import read_table, write_table
from fundmill.stages import backfill, charts, outputs
from fundmill.stages.charts import export_score_charts
from fundmill.stages.exploration import explore
from fundmill.stages.fund_list import FundList
from fundmill.stages.models import FrozenModel
from fundmill.stages.publishing import export_report
from fundmill.stages.runner import run_stages
from tests import brute_force
from tests.comparison import assert_same_rows, run_reference_sql
from tests.helpers import column, fail_once, make_input_df, physical_plan, rows
from tests.made_up import update, write_tables


@pytest.fixture
def delivery(tmp_path) -> str:
    """Return a directory of two synthetic CSV files with different headers and one malformed line."""
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    fund_lines = [
        f"Fund {n},House {n % 3},Equity,{100 * n},{n % 7 + 1},{n - 2},{3 * n}"
        for n in range(12)
    ]
    header = "Scheme Name,AMC Name,Category,Fund Size (Cr),SD,Returns 1Yr,Returns 3Yr"
    (delivery_dir / "a.csv").write_text("\n".join([header, *fund_lines]))
    (delivery_dir / "b.csv").write_text(
        'returns_5yr,returns_3yr,scheme_name\r\n40,90,"Best, by far"\r\n1,2,"open\r\n'
    )
    return str(delivery_dir)


def test_run_resumes_from_failed_stage(spark, delivery, tmp_path, monkeypatch):
    output = str(tmp_path / "out")
    fail_once(
        monkeypatch,
        outputs,
        "write_table",
        when=lambda df, path, *_: path.endswith("dim_amc"),
    )
    with pytest.raises(ConnectionError):
        run_stages(spark, delivery, output)
    assert run_stages(spark, delivery, output) == ["marts", "report"]
    assert run_stages(spark, delivery, output) == []

    top_funds = (
        read_table(spark, f"{output}/marts/agg_top50").orderBy("top50_rank").collect()
    )
    assert (len(top_funds), top_funds[0].scheme_name, top_funds[0].fund_id) == (
        13,
        "Best, by far",
        13,
    )
    assert rows(read_table(spark, f"{output}/quarantine")) == [
        ("b.csv", 3, "misplaced_quote", '1,2,"open')
    ]
    reports = {
        path.stem: json.loads(path.read_text())
        for path in Path(output, "run_log").glob("*.json")
    }
    assert set(reports) == {
        "missing_values",
        "cleaning",
        "choice_of_k",
        "clusters",
        "scores",
        "marts",
    }
    assert (
        reports["cleaning"][0]["rows_kept"],
        reports["scores"][0]["penalised_count"],
    ) == (13, 3)

    assert (
        main(["run", "--input", delivery, "--output", output, "--stage", "score"]) == 0
    )
    assert run_stages(spark, delivery, output) == ["marts", "report"]
    Path(delivery, "c.csv").write_text("returns_1yr\n5\n")
    assert run_stages(spark, delivery, output) == ["clean", "score", "marts", "report"]


def test_single_file_is_processed_with_its_own_schema(spark, tmp_path):
    source = tmp_path / "list.csv"
    output = str(tmp_path / "out")
    source.write_text(
        'Scheme Name,Risk,SD,Returns 3Yr,Exit Load\n"two\nlines",High,2,10.5,1\nother,,-,8.5,\n'
    )
    assert run_stages(spark, str(source), output) + run_stages(
        spark, str(source), output, "explore"
    ) == [
        "clean",
        "score",
        "marts",
        "report",
        "explore",
    ]
    assert column(read_table(spark, f"{output}/clean"), "exit_load") == [1, 1]
    fact_df = read_table(spark, f"{output}/marts/fact_funds").select(
        "fund_id", "scheme_name", "risk_level", "sharpe"
    )
    assert rows(fact_df) == [(1, "two\nlines", "High", 2), (2, "other", "High", 1)]


def test_stage_with_missing_input_fails_with_clear_error(
    spark, delivery, tmp_path, capsys
):
    with pytest.raises(MissingInputError, match="no delivery"):
        run_stages(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    assert (
        main(
            [
                "run",
                "--input",
                delivery,
                "--output",
                str(tmp_path / "out"),
                "--stage",
                "marts",
            ]
        )
        == 1
    )
    assert "needs stage score" in capsys.readouterr().err


def test_full_run_assigns_ids_and_ranks_across_all_files(answers, folders):
    funds = (
        run_reference_sql(folders["awkward"], "clean_csv_funds")
        .to_pandas()
        .sort_values(["file_name", "line_no"])
    )
    top_funds = answers.frame("awkward", "run_all_stages", "top50_rank")
    assert list(top_funds.scheme_name) == list(
        funds.scheme_name.iloc[top_funds.fund_id - 1]
    )
    assert top_funds.sort_values(
        ["investment_score", "fund_id"], ascending=[False, True]
    ).index.is_monotonic_increasing
    scores = brute_force.standard_scores(funds).set_axis(range(1, len(funds) + 1))
    ranks = scores.rank(method="min", ascending=False)
    actual = top_funds.set_index("fund_id")
    assert dict(actual.investment_score) == pytest.approx(dict(scores[ranks <= 50]))
    assert dict(actual.rank_by_score) == dict(ranks[ranks <= 50])


def test_file_and_directory_inputs_match_and_line_counts_reconcile(spark, tmp_path):
    # Synthetic fund list, including the malformed lines.
    lines = [f"Fund {number},{number % 7},{number}" for number in range(100)]
    lines[9], lines[20], lines[30], lines[40], lines[50] = (
        '"open,1,2',
        "a,1,2,3",
        "",
        '"two\nlines",1,2',
        "none,1,",
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "list.csv").write_text(
        "\n".join(["Scheme Name,SD,Returns 1Yr", *lines])
    )

    def run_clean_stage(source: str, output: str) -> tuple[list, list]:
        run_stages(spark, f"{tmp_path}/{source}", f"{tmp_path}/{output}", "clean")
        clean_df, quarantine_df = (
            read_table(spark, f"{tmp_path}/{output}/{name}")
            for name in ("clean", "quarantine")
        )
        return rows(clean_df.select("line_no", "scheme_name", "returns_1yr")), rows(
            quarantine_df.select("line_no", "reason")
        )

    funds, quarantined = run_clean_stage("in/list.csv", "alone")
    assert (funds, quarantined) == run_clean_stage("in", "pooled")
    assert (
        quarantined == [(11, "misplaced_quote"), (22, "too_many_fields")]
        and (42, "two\nlines", 2) in funds
    )
    expected_counts = dict(
        line_count=102,
        kept=96,
        dropped=1,
        quarantined=2,
        empty_lines=1,
        continued_lines=1,
    )
    assert (
        json.loads((tmp_path / "alone/run_log/lines.json").read_text())
        == [expected_counts]
        and len(funds) == 96
    )


def test_extra_marts_depend_only_on_saved_scored_table(
    spark, folders, tmp_path, capsys
):
    assert main(["extra-marts", "--output", str(tmp_path)]) == 1
    assert "no finished table" in capsys.readouterr().err
    first_run = marts.export_extra_marts(
        spark, folders["awkward"], str(tmp_path)
    ).toArrow()
    scored_files = sorted(tmp_path.glob("scored/*"))
    assert_same_rows(
        marts.export_extra_marts(
            spark, str(tmp_path / "gone"), str(tmp_path)
        ).toArrow(),
        first_run,
    )
    assert (
        main(["extra-marts", "--output", str(tmp_path), "--table", "category_aum"]) == 0
    )
    assert (
        sorted(tmp_path.glob("scored/*")) == scored_files
        and not (tmp_path / "marts").exists()
    )

    funds = run_reference_sql(folders["awkward"], "clean_csv_funds").to_pandas()
    actual = first_run.to_pandas().set_index(["table_name", "position"]).sort_index()
    declared_risk = funds.risk_level.where(funds.risk_level.between(1, 6))
    scores_by_risk = brute_force.standard_scores(funds).groupby(declared_risk)
    assert list(actual.fund_count["agg_sebi_risk"]) == list(scores_by_risk.size())
    assert list(actual.measure["agg_sebi_risk"]) == pytest.approx(
        list(scores_by_risk.mean()), abs=0.001
    )
    assert actual.fund_count["agg_risk_return"].sum() == declared_risk.count()
    assert list(actual.measure["category_aum"]) == pytest.approx(
        list(funds.groupby("category").fund_size_cr.sum())
    )
    assert (
        len(actual.loc["agg_top30"]) >= 30
        and actual.measure["agg_top30"].is_monotonic_decreasing
    )


def test_chart_datasets_match_queries_and_share_cluster_assignments(
    spark, answers, folders, tmp_path
):
    names = [
        "k_sweep",
        "score_histogram",
        "leaderboard",
        "cluster_radar",
        "risk_return_points",
    ]
    answers.prepare("awkward", [*names, "pca_projection", "score_funds"])
    summary = (
        scoring.export_score_charts(spark, folders["awkward"], str(tmp_path))
        .toPandas()
        .set_index("dataset")
    )
    for name in names:
        written = (
            read_table(spark, f"{tmp_path}/charts/{name}").drop("centres").toArrow()
        )
        assert_same_rows(
            written, answers.table("awkward", name).select(written.column_names)
        )
        assert (
            tuple(summary.loc[name, ["row_count", "column_count"]])
            == answers.table("awkward", name).shape
        )

    scored = answers.frame("awkward", "score_funds", "fund_key")
    projection = answers.frame("awkward", "pca_projection", "fund_key").join(
        scored[["cluster", "risk_cluster_label"]]
    )
    written = (
        read_table(spark, f"{tmp_path}/charts/pca_projection")
        .toPandas()
        .set_index("fund_key")
        .sort_index()
    )
    pd.testing.assert_frame_equal(written, projection)
    assert list(summary.cluster_count.dropna()) == [scored.cluster.nunique()] * 3
    pca_summary = summary.loc["pca_projection"]
    assert (pca_summary.x_min, pca_summary.x_max) == pytest.approx(
        (projection.pc1.min(), projection.pc1.max())
    )
    assert (
        summary.fund_total["cluster_radar"]
        == 5 * summary.fund_total["score_histogram"]
        == 5 * len(scored)
    )


def test_charts_with_missing_columns_are_skipped(spark, tmp_path):
    write_table(
        spark.range(3).selectExpr("id AS fund_key", "double(id) AS investment_score"),
        f"{tmp_path}/scored",
    )
    assert rows(export_score_charts(spark, str(tmp_path))) == [
        ("score_histogram", 50, 6, 3, 0, 2, None)
    ]


def test_refit_codegen_stays_within_jit_method_size_limit(spark, folders, monkeypatch):
    monkeypatch.setattr(Sweep, "best_k", max(K_CANDIDATES))
    generated_code = physical_plan(
        clustering.refit_risk_tiers(spark, folders["awkward"]), "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= 8000
    )


def test_cli_lists_and_runs_queries(spark, folders, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "The 50 funds with the highest score" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "size_share",
                "--data",
                folders["sample"],
                "--output",
                str(tmp_path),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/result").toArrow(),
        run_reference_sql(folders["sample"], "size_share"),
    )


def test_unscorable_files_are_reported(spark, folders, tmp_path):
    deliveries.score_each_csv_file(spark, folders["awkward"], str(tmp_path))
    assert dict(read_table(spark, f"{tmp_path}/unscorable_files").collect()) == {
        "empty_header.csv": "empty_header",
        "only_mark.csv": "empty_header",
        "misquoted_header.csv": "misquoted_header",
        "repeated.csv": "repeated_column",
        "header_only.csv": "no_good_records",
        "no_returns.csv": "no_returns",
        "junk_returns.csv": "no_returns",
    }


def test_invalid_profile_rows_are_reported(spark, folders, tmp_path):
    scoring.top30_by_profile(spark, folders["awkward"], str(tmp_path))
    assert dict(
        read_table(spark, f"{tmp_path}/unusable_profile_rows")
        .select("feature", "problem")
        .collect()
    ) == {
        "Sharpe": "unknown_feature",
        "beta": "missing_weight",
        "alpha": "weight_not_positive",
        "rari": "missing_weight",
    }


def test_explore_skips_datasets_with_missing_columns(spark, tmp_path):
    funds_df = clean(
        create_local_df(
            spark,
            [(1, "House", 4.0)],
            "fund_key long, amc_name string, returns_3yr double",
        )
    )
    assert rows(explore(funds_df, str(tmp_path))) == [
        ("return_histogram", 40, 6, 1),
        ("top_amcs_by_count", 1, 3, 1),
    ]


def test_report_sheets_are_written_in_row_order(spark, tmp_path, as_if_large):
    columns = [
        "id AS fund_key",
        "string(id) AS scheme_name",
        "double(id * 37 % 100) AS investment_score",
    ]
    scored_df = spark.range(200).selectExpr(*columns)
    assert rows(export_report(scored_df, str(tmp_path))) == [
        (1, "Top 50 Funds", 50, 3, 50, "27")
    ]
    parts = sorted(tmp_path.glob("top_50_funds/part-*"))
    lines = [line for part in parts for line in part.read_text().splitlines()[1:]]
    assert [int(line.split(",")[0]) for line in lines] == list(range(1, 51))


def test_loaded_model_reproduces_training_scores_and_tiers(
    spark, answers, folders, tmp_path
):
    raw_df = read_raw_funds(spark, folders["sample"])
    path = str(tmp_path / "model.json")
    FrozenModel.fit(raw_df, with_tiers=True).save(spark, path)
    predictions_df = FrozenModel.load(spark, path).apply(
        raw_df.where(has_return(raw_df))
    )
    actual = predictions_df.toPandas().set_index("fund_key").sort_index()
    expected = answers.frame("sample", "score_funds", "fund_key")
    assert (actual.investment_score == expected.investment_score).all()
    tier_columns = ["cluster", "risk_cluster_label"]
    assert (actual[tier_columns] == expected[tier_columns]).mean(axis=None) >= 0.99


def test_merge_is_order_independent_and_idempotent(spark, folders, tmp_path):
    updates_df = fund_updates(spark, folders["awkward"])
    fund_list = FundList(spark, str(tmp_path))
    fund_list.initialise(read_raw_funds(spark, folders["awkward"]))
    for batch_filter in ("update_id % 3 = 2", "update_id % 3 = 0", "update_id % 3 > 0"):
        fund_list.merge(updates_df.where(batch_filter))
    assert_same_rows(
        fund_list.read().toArrow(),
        run_reference_sql(folders["awkward"], "merge_fund_updates"),
    )
    invalid_df = updates_df.where("fund_key IS NULL OR as_of IS NULL")
    assert set(
        column(spark.read.parquet(f"{tmp_path}/quarantine"), "update_id")
    ) == set(column(invalid_df, "update_id"))


def test_only_newer_update_reopens_closed_fund(spark, tmp_path):
    fund_list = FundList(spark, str(tmp_path))
    fund_list.initialise(make_input_df(spark, "funds_raw", [{"fund_key": 1}]))
    for record, expected in [
        (update(1, 1, 20, is_closed=True), []),
        (update(2, 1, 10), []),
        (update(3, 1, 20), [3]),
    ]:
        fund_list.merge(make_input_df(spark, "fund_updates", [record]))
        assert column(fund_list.read(), "update_id") == expected


def test_backfill_resumes_and_recomputes_only_requested_or_stale_months(
    spark, tmp_path, monkeypatch
):
    def list_part_files() -> dict[str, list[Path]]:
        return {
            month.name: sorted(month.glob("part-*")) for month in tmp_path.iterdir()
        }

    raw_df = make_input_df(spark, "funds_raw", [{"fund_key": 1, "returns_1yr": 1.0}])
    updates_df = make_input_df(
        spark,
        "fund_updates",
        [update(1, 2, 5, returns_1yr=2.0), update(2, 1, 40, is_closed=True)],
    )
    fail_once(
        monkeypatch,
        backfill,
        "write_table",
        when=lambda df, path: path.endswith("02-01"),
    )
    with pytest.raises(ConnectionError):
        backfill.backfill_top_funds(raw_df, updates_df, str(tmp_path))
    files_after_failure = list_part_files()

    monthly_df = backfill.backfill_top_funds(raw_df, updates_df, str(tmp_path))
    assert column(monthly_df, "fund_count", order="month_start") == [2, 2, 1]
    files_after_resume = list_part_files()
    backfill.backfill_top_funds(raw_df, updates_df, str(tmp_path), redo=["2024-01-01"])
    assert (
        files_after_failure["2024-01-01"]
        == files_after_resume["2024-01-01"]
        != list_part_files()["2024-01-01"]
    )
    assert files_after_resume["2024-02-01"] == list_part_files()["2024-02-01"]

    files_after_redo = list_part_files()
    late_df = make_input_df(spark, "fund_updates", [update(3, 3, 35, returns_1yr=3.0)])
    monthly_df = backfill.backfill_top_funds(
        raw_df, updates_df.union(late_df), str(tmp_path)
    )
    assert column(monthly_df, "fund_count") == [2, 2, 2, 2]
    assert files_after_redo["2024-01-01"] == list_part_files()["2024-01-01"]


def test_backfill_rebuilds_on_changed_fund_list_but_not_on_duplicate_update(
    spark, tmp_path
):
    def run_backfill(funds: list[dict], updates: list[dict]) -> list[int]:
        input_dfs = make_input_df(spark, "funds_raw", funds), make_input_df(
            spark, "fund_updates", updates
        )
        return column(
            backfill.backfill_top_funds(*input_dfs, str(tmp_path)),
            "fund_key",
            order="rank",
        )

    updates = [update(1, 2, 5, returns_3yr=2.0)]
    assert run_backfill([{"fund_key": 1, "returns_3yr": 1.0}], updates) == [2, 1]
    part_files = sorted(tmp_path.rglob("part-*"))
    run_backfill([{"fund_key": 1, "returns_3yr": 1.0}], updates * 2)
    assert sorted(tmp_path.rglob("part-*")) == part_files
    assert run_backfill([{"fund_key": 1, "returns_3yr": 3.0}], updates) == [1, 2]
