"""Tests for the staged analysis pipeline and the CLI, verified against their output files."""

from __future__ import annotations

import csv
import json
from pathlib import Path
from unittest import mock

import pytest

from tests.awkward import write_table
from tests.rows import AS_OF, line, make_feed_row
from tillscope import cli
from tillscope.plans import analysis, publishing
from tillscope.plans.outputs import (
    BUSINESS_REPORTS,
    REPORTS,
    SCORING_REPORTS,
    OutputFolder,
)
from tillscope.sources import schemas
from tillscope.sources.dataset import Dataset


def report(folder: Path) -> list[dict]:
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_all_outputs(folder: Path) -> dict:
    (json_path,) = (folder / "analytics.json").glob("*.json")
    reports = {name: report(folder / f"{name}.csv") for name in REPORTS}
    return reports | {"analytics": json.loads(json_path.read_text(encoding="utf-8"))}


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("inputs"))
    Dataset(spark, awkward_dir).export_csv(folder)
    return folder


@pytest.fixture(scope="module")
def finished(spark, inputs, tmp_path_factory) -> dict:
    folder = tmp_path_factory.mktemp("outputs")
    analysis.run(spark, inputs, str(folder), AS_OF)
    return read_all_outputs(folder)


def test_reports_have_expected_columns_and_sort_order(finished):
    for name, spec in REPORTS.items():
        assert list(finished[name][0]) == spec.schema.names
        if spec.revenue and name != "monthly_trend":
            key = spec.schema.names[0]
            sort_keys = [
                (-float(row[spec.revenue]), row[key]) for row in finished[name]
            ]
            assert sort_keys == sorted(sort_keys), name
    months = [row["month"] for row in finished["monthly_trend"]]
    assert months == sorted(months)


def test_analytics_bundle_is_single_document_consistent_with_reports(finished):
    bundle = finished["analytics"]
    sections = [
        "kpis",
        "segments",
        "rfm_scatter",
        "monthly_trend",
        "category",
        "country",
        "clusters",
    ]
    assert list(bundle) == sections
    assert bundle["kpis"]["total_customers"] == len(finished["rfm_scored"])
    assert sum(cluster["count"] for cluster in bundle["clusters"]) == len(
        finished["rfm_scored"]
    )
    assert [(entry["country"], entry["revenue"]) for entry in bundle["country"]] == [
        (row["country"], float(row["revenue"])) for row in finished["country_summary"]
    ]


def test_failed_run_reports_stage_and_resumes_from_it(
    spark, inputs, finished, tmp_path
):
    def get_first_stage_mtimes():
        folders = [
            tmp_path / "store",
            *(tmp_path / f"{name}.csv" for name in BUSINESS_REPORTS),
        ]
        return {
            path: path.stat().st_mtime_ns
            for folder in folders
            for path in folder.rglob("*")
        }

    outage = mock.patch.object(
        analysis, "segment_summary", side_effect=OSError("made-up outage")
    )
    with outage, pytest.raises(
        analysis.StageFailedError, match="score_and_segment"
    ) as exc_info:
        analysis.run(spark, inputs, str(tmp_path), AS_OF)
    output_names = {path.stem for path in tmp_path.iterdir()}
    assert output_names == {"store", *BUSINESS_REPORTS, "rfm_scored"}
    mtimes_before = get_first_stage_mtimes()

    analysis.run(
        spark, "no inputs needed", str(tmp_path), AS_OF, start_at=exc_info.value.stage
    )
    assert get_first_stage_mtimes() == mtimes_before
    assert read_all_outputs(tmp_path) == finished


def test_scoring_reads_single_metrics_file_in_any_row_or_column_order(
    spark, finished, tmp_path
):
    metrics = finished["rfm_raw"]
    with (tmp_path / "rfm_raw.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, sorted(metrics[0]))
        writer.writeheader()
        writer.writerows(reversed(metrics))
    analysis.score_and_segment(OutputFolder(spark, str(tmp_path)))
    for name in SCORING_REPORTS:
        assert report(tmp_path / f"{name}.csv") == finished[name]


def test_stage_rejects_partially_written_report(spark, tmp_path):
    (tmp_path / "rfm_raw.csv" / "_temporary").mkdir(parents=True)
    with pytest.raises(analysis.StageFailedError, match="rfm_raw.csv is incomplete"):
        analysis.run(
            spark, "unused", str(tmp_path), AS_OF, start_at="score_and_segment"
        )


def write_inputs(folder: Path, quantity: str = "2", second_id: str = "T2") -> str:
    """Write synthetic CSVs: five customers with one transaction each, with reordered columns."""
    folder.mkdir(exist_ok=True)
    ids = enumerate(["T1", second_id, "T3", "T4", "T5"], start=1)
    files = {
        "transactions": [
            "revenue,quantity,transaction_id,customer_id,product_id,transaction_date,unit_price,"
            "country,channel",
            *(f"{n}0,{quantity},{key},C{n},P1,2024-0{n}-01,5,UK," for n, key in ids),
        ],
        "customers": [
            ",".join(schemas.CUSTOMERS.names),
            *(f"C{n},UK,,65+,F,1" for n in "12345"),
        ],
        "products": [",".join(schemas.PRODUCTS.names), "P1,Mug,Kitchen,4.5"],
    }
    for name, records in files.items():
        (folder / f"{name}.csv").write_text("\n".join(records))
    return str(folder)


@pytest.mark.parametrize(
    "fault", [{"quantity": ""}, {"quantity": "two"}, {"second_id": "T1"}]
)
def test_invalid_inputs_fail_run_before_publishing(spark, tmp_path, caplog, fault):
    inputs = write_inputs(tmp_path / "in", **fault)
    output = tmp_path / "out"
    assert cli.main(["run", "--input", inputs, "--output", str(output)]) == 1
    assert "stage load_and_report failed: transactions has" in caplog.text
    assert not list(output.glob("*.csv")) and not list(output.glob("store/_versions/*"))


def test_rerun_with_custom_rules_overwrites_previous_outputs(spark, tmp_path):
    rules = {
        "rules": [{"segment": "Top", "monetary": [5, 5]}],
        "recommendations": {"Top": "Call"},
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    args = [
        "run",
        "--input",
        write_inputs(tmp_path / "in"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert (
        cli.main([*args, "--as-of", "2030-01-01", "--stop-after", "load_and_report"])
        == 0
    )
    assert (
        cli.main(
            [*args, "--as-of", "2024-05-02", "--rules", str(tmp_path / "rules.json")]
        )
        == 0
    )

    outputs = read_all_outputs(tmp_path / "out")
    assert [row["recency_days"] for row in outputs["rfm_raw"]] == [
        "1",
        "31",
        "62",
        "91",
        "122",
    ]
    assert [
        (row["segment"], row["recommendation"]) for row in outputs["segments_summary"]
    ] == [
        ("Need Attention", "Targeted discount; limited-time offer"),
        ("Top", "Call"),
    ]


def test_cli_loads_streams_and_queries_store(spark, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    load_args = [
        "load",
        "--input",
        write_inputs(tmp_path / "in", second_id="T1"),
        *store_args,
    ]
    assert cli.main(load_args) == 1
    assert cli.main([*load_args, "--quarantine"]) == 0

    correction = [make_feed_row(1, 0, line("T5", "C5", "2024-05-01", revenue=7))]
    write_table(tmp_path / "inbox", "first", correction, schemas.TRANSACTION_FEED)
    assert (
        cli.main(["stream", "upsert", "--inbox", str(tmp_path / "inbox"), *store_args])
        == 0
    )

    query = "SELECT sum(revenue) AS total FROM transactions WHERE transaction_date >= ?"
    assert (
        cli.main(
            ["sql", query, "2024-04-01", *store_args, "--csv", str(tmp_path / "sum")]
        )
        == 0
    )
    assert report(tmp_path / "sum") == [{"total": "47.00"}]

    assert cli.main(["superseded", *store_args]) == 0
    assert capsys.readouterr().out.strip().endswith("part=2024-05")


def test_cli_publishes_from_store_and_shows_results(spark, tmp_path, caplog):
    store_args = ["--store", str(tmp_path / "store")]

    def show_table(name):
        assert cli.main(["show", name, *store_args, "--csv", str(tmp_path / name)]) == 0
        return report(tmp_path / name)

    assert cli.main(["publish", "cube", *store_args]) == 1
    assert "no table transactions" in caplog.text
    assert (
        cli.main(["load", "--input", write_inputs(tmp_path / "in"), *store_args]) == 0
    )
    assert (
        cli.main(
            [
                "publish",
                *publishing.JOBS,
                "models",
                *store_args,
                "--as-of",
                "2024-06-01",
            ]
        )
        == 0
    )
    assert cli.main(["publish", "scores", *store_args, "--as-of", "2026-01-01"]) == 0

    # The frozen boundaries give every customer r_score 1; recomputed quintiles would span 1 to 5.
    scores = {(row["r_score"], row["m_score"]) for row in show_table("customer_scores")}
    assert scores == {("1", score) for score in "12345"}
    assert len(list((tmp_path / "store/models/clusters").glob("*.json"))) == 2
    assert (
        len(show_table("segment_snapshots"))
        == len(show_table("standard_features"))
        == 5
    )
    grand_total = {
        "grain": "all",
        "period": "all",
        "transactions": "5",
        "active_customers": "5",
    }
    assert grand_total in show_table("active_customers")
    assert cli.main(["show", "hourly_quality", *store_args]) == 1


def test_analyses_can_be_listed_and_run_by_name(spark, small_dir, capsys):
    assert cli.main(["list"]) == 0
    assert cli.main(["analyse", "data_quality", "--data", small_dir]) == 0
    stdout = capsys.readouterr().out
    assert "segment_summary" in stdout and "null_customer_id" in stdout
