from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pytest

from quayflow.cli import build_parser, main
from quayflow.jobs import get_all_jobs
from quayflow.layouts import NUMBER, TEXT
from quayflow.plans.incremental.expected_sql import LATEST_SHIPMENTS
from tests.support import (
    add_file,
    assert_matches_sql,
    collect_sorted_rows,
    make_shipment,
    update,
    write_inputs,
)


def test_all_jobs_are_listed_in_cli_and_readme(capsys):
    main(["jobs"])
    stdout = capsys.readouterr().out
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in get_all_jobs() if f"  {name} " not in stdout] == []
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "words, option, value",
    [
        ("worst_lanes", "top", 10),
        ("late_arrival_risk --cutoff 2025-07-01", "cutoff", date(2025, 7, 1)),
        ("incremental_late_rows --overlap 1.5", "overlap", timedelta(minutes=90)),
        (
            "schema_evolution_load --namespace out --additions teu:number,agent:text",
            "additions",
            {"teu": NUMBER, "agent": TEXT},
        ),
    ],
)
def test_job_options_parse_to_expected_types(words, option, value):
    args = build_parser().parse_args(["run", *words.split(), "--source", "in"])
    assert getattr(args, option) == value


@pytest.mark.parametrize(
    "words, complaint",
    [
        ("no_such_job", "invalid choice"),
        ("full_refresh", "--namespace"),
        ("schema_evolution_load --namespace out --additions teu", "NAME:number"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, words, complaint):
    with pytest.raises(SystemExit):
        main(["run", *words.split(), "--source", "in"])
    assert complaint in capsys.readouterr().err


def test_writes_output_without_overwriting_existing_files(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "result")
    command = [
        "run",
        "preview_shipments",
        "--source",
        awkward,
        "--rows",
        "1",
        "--output",
        output_dir,
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert collect_sorted_rows(spark.read.parquet(output_dir), "shipment_id") == [
        ("clock-change",)
    ]


def test_fail_if_exits_when_rows_match_condition(spark, awkward):
    command = ["run", "merge_source_check", "--source", awkward, "--fail-if"]
    main([*command, "row_count = 0"])
    with pytest.raises(SystemExit, match="2 rows .* NOT accepted"):
        main([*command, "NOT accepted"])


def test_stream_then_inspect_compact_and_publish(spark, tmp_path, namespace, capsys):
    source = write_inputs(
        tmp_path / "source",
        raw_shipments=[make_shipment("S1")],
        shipment_updates=[update(1, "S2")],
    )
    add_file(source, "shipment_updates", [update(2, "S1", status="Cancelled")])

    def run_cli(*args):
        main([*args, "--namespace", namespace])
        return capsys.readouterr().out

    assert "Cancelled" in run_cli(
        "run", "stream_upsert", "--source", source, "--max-files", "1"
    )
    assert "silver_shipments: version 3" in run_cli("tables")
    compacted_df = spark.read.parquet(run_cli("compact").splitlines()[-1]).drop(
        "_batch_date"
    )
    assert_matches_sql(compacted_df, source, LATEST_SHIPMENTS)
    assert run_cli("tables").count("unused") == 3
    view_name = run_cli("publish", "--database", "operations").strip()
    assert collect_sorted_rows(spark.table(view_name)) == collect_sorted_rows(
        compacted_df
    )
