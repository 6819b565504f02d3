"""Tests for the individual CLI jobs and for running the CLI as a subprocess."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from offerlake import cli, schemas
from offerlake.sources.zones import MissingDayError
from offerlake.analytics.upkeep import WORDING_TARGET_COLUMNS
from offerlake.operators.curation import DEFAULT_VOCABULARY
from tests.support.compare import values
from tests.support.rows import (
    card,
    day,
    make_detail_page,
    create_df,
    make_listing_page,
    make_offer,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path, history):
    """Provide a job runner that sets each path option to ``tmp_path / <option>`` and returns the job's report."""
    listing_pages = [
        make_listing_page(1, 1, [1, 2], on=0),
        make_listing_page(2, 1, [1, 2, 3], on=1),
    ]
    write_parquet(
        tmp_path / "listing-pages" / "0.parquet", listing_pages, schemas.LISTING_PAGES
    )
    write_parquet(
        tmp_path / "detail-pages" / "0.parquet",
        (make_detail_page(n, n) for n in (1, 2, 3)),
        schemas.DETAIL_PAGES,
    )

    def run(command: str, *options: str):
        argv = command.split()
        for name in options:
            is_table = name == "history"
            argv += [
                f"--{name}",
                *([history.name, "--history-location"] * is_table),
                str(tmp_path / name),
            ]
        return json.loads(cli.run(spark, cli.parse(argv)))

    return run


def test_runs_pipeline_stages_individually(run, history):
    collect_report = run("collect --all-days", "listing-pages", "raw", "page-report")
    assert collect_report == {"listings": {str(day(0)): 2, str(day(1)): 3}}
    enrich_report = run(
        "enrich --budget 2", "raw", "detail-pages", "enriched", "history"
    )
    assert enrich_report == {
        str(day(1)): {"n_raw": 3, "n_known": 0, "n_new": 3, "n_enriched": 2}
    }
    with pytest.raises(MissingDayError):
        run(f"curate {day(0)}", "enriched", "curated")
    assert run(f"curate {day(1)}", "enriched", "curated") == {"n_curated": 2}
    assert run("load", "curated", "rejected", "history")["table"]["n_rows"] == 2
    assert run("upsert", "curated", "output", "history") == {"version": 2}
    assert values(history.read(), "offer_id", "scrap_date") == [
        ("1", day(1)),
        ("2", day(1)),
    ]


def test_wording_file_overrides_default_vocabulary(spark, run, tmp_path):
    write_parquet(
        tmp_path / "enriched" / "0.parquet",
        [make_offer(1, location="Nowy Sącz")],
        schemas.ENRICHED,
    )
    (tmp_path / "wording").write_text(json.dumps({"cities": ["nowy sącz"]}))
    run("curate", "enriched", "curated", "wording")
    assert values(spark.read.parquet(str(tmp_path / "curated")), "location_city") == [
        "Nowy Sącz"
    ]
    (tmp_path / "wording").write_text(json.dumps({"towns": []}))
    with pytest.raises(SystemExit):
        run("curate", "enriched", "curated", "wording")


def test_wording_changes_report_previews_vocabulary_overrides(spark, run, tmp_path):
    hourly_offer = make_offer(
        1, position_level="senior", salary_raw="100 zł", salary_unit_raw="netto / godz."
    )
    write_parquet(
        tmp_path / "data" / "enriched_offers.parquet",
        [hourly_offer, make_offer(2)],
        schemas.ENRICHED,
    )
    (tmp_path / "wording").write_text(
        json.dumps({"hours_per_month": 168, "position_ranks": {"senior": 9}})
    )
    run("report wording_changes", "data", "output", "wording")
    changes_df = spark.read.parquet(str(tmp_path / "output" / "wording_changes"))
    assert values(changes_df, "field_name", "old_value", "new_value", "n_rows") == [
        ("position_rank", "4", "9", 1),
        ("salary_equiv_monthly", "16000.0", "16800.0", 1),
    ]
    assert WORDING_TARGET_COLUMNS.keys() == vars(DEFAULT_VOCABULARY).keys()
    with pytest.raises(SystemExit, match="takes no --wording"):
        run("report offers_by_region", "data", "output", "wording")


def test_valid_pages_are_not_quarantined(run):
    assert run("quarantine", "listing-pages", "detail-pages", "output") == {
        "problems": {}
    }


def test_daily_run_and_backfill(run, history):
    options = ("listing-pages", "detail-pages", "lake", "history")
    assert run(f"run-day {day(0)}", *options)["loaded"]["n_loaded"] == 2
    assert [
        report["n_curated"] for report in run(f"backfill {day(1)} {day(9)}", *options)
    ] == [1]
    assert values(history.read(), "offer_id") == ["1", "2", "3"]


def test_history_table_jobs(spark, run, history, tmp_path, odd_dir):
    rows = [
        make_offer(
            n,
            job_title="QA",
            salary_equiv_monthly=1000.0 * n,
            specialization_general="qa",
        )
        for n in range(10)
    ]
    history.replace_days(create_df(spark, rows, schemas.CURATED))
    assert run("migrate", "history")["migrated"] is False
    assert run("repair", "output", "history") == {"repaired": {}}
    assert run("validate", "output", "history")["failures"]["implausible_salary"] == 2
    assert run("dashboard", "output", "history")["salary_distribution"] == 2
    assert run("train", "models", "history")["job_type"]["qa"] == 1.0
    assert run("score", "models", "output", "history") == {"n_offers": 10}
    assert run(f"report offers_by_region --data {odd_dir}", "output") == {
        "offers_by_region": 3
    }
    write_parquet(
        tmp_path / "enriched" / "0.parquet", [make_offer(1)], schemas.ENRICHED
    )
    assert run("stream-scores", "enriched", "models", "output") == {"n_scored": 1}


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        ("curate", ["enriched", "history"], {"n_rows": 1}),
        ("queue", ["raw", "history"], {"n_queued": 1}),
        ("track", ["raw"], {"n_offers": 1}),
        ("details", ["detail-pages"], {"n_urls": 3}),
        ("pairs", ["raw", "detail-pages"], {"n_pairs": 1}),
        ("health", ["detail-pages"], {"n_alerts": 0}),
        ("counts", ["curated"], {"n_groups": 1}),
    ],
)
def test_streaming_jobs(run, tmp_path, job, options, expected):
    for name, schema in {
        "raw": schemas.RAW,
        "enriched": schemas.ENRICHED,
        "curated": schemas.CURATED,
    }.items():
        write_parquet(tmp_path / name / "0.parquet", [card(1) | make_offer(1)], schema)
    assert run(f"stream-{job}", *options, "output").items() >= expected.items()


def test_failed_precondition_exits_with_error_message(tmp_path):
    write_parquet(
        tmp_path / "history" / "old.parquet", [make_offer(1)], schemas.CURATED
    )
    write_parquet(
        tmp_path / "curated" / f"batch_date={day()}" / "0.parquet",
        [make_offer(2)],
        schemas.CURATED,
    )
    command = "-m offerlake load --curated curated --rejected rejected --history jobs.offers --history-location history"
    environment = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[2])}
    process = subprocess.run(
        [sys.executable, *command.split()],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert (
        "offerlake load: jobs.offers is not partitioned by scrap_date" in process.stderr
    )
