import json

import pytest

from rxmart import LiveMart, Store, cli, tables
from rxmart.jobs.loads import load_tables
from rxmart.plans.adjustments import ADDITIVE_TABLES
from rxmart.sources.registry import HEADER_TO_COLUMN
from rxmart.streaming.ingredient_monthly import INGREDIENT_MONTHLY
from tests.builders import make_document, build_document_tables, write_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a helper that runs a CLI command in the test session and parses its JSON output."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(command_line, store, source=None):
        source_args = ["--source", source.folder] if source else []
        cli.main([*command_line.split(), "--mart", store.root, *source_args])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_setup_refresh_and_view_end_to_end(run, source_of, store):
    source = source_of(
        **build_document_tables(
            make_document(), make_document(doctor=2), make_document(doctor=2)
        ),
        doctors=[(1,), (2,)],
    )
    run("setup", store, source)
    refresh_result = run(
        "refresh --only dim_doctor doctor_type_daily --requested-by me", store, source
    )
    assert [table["row_count"] for table in refresh_result["tables"]] == [2, 2]
    page = run("view audit --last-days 7 --today 2025-08-31", store)
    assert [(row["position"], row["doctor_id"]) for row in page["by_documents"]] == [
        (1, 2),
        (2, 1),
    ]
    assert page["institutions"] == []
    assert run("view loads", store)["runs"][0]["requested_by"] == "me"


def test_adjust_is_idempotent_per_batch_name(run, source_of, store):
    source = source_of(
        **build_document_tables(make_document(doctor=1, unit=1)),
        link_corrections=[(1, 2, 1, "S")],
    )
    load_tables(LiveMart(source), store, ADDITIVE_TABLES)
    assert len(run("adjust --batch first", store, source)["adjusted"]) == len(
        ADDITIVE_TABLES
    )
    assert run("adjust --batch first", store, source) == {"adjusted": []}
    assert store.read(tables.DOCTOR_DAILY).select(
        "doctor_id", "documents"
    ).collect() == [(2, 1)]


def test_standalone_load_commands(run, source_of, store, tmp_path):
    source = source_of(
        **build_document_tables(make_document(), make_document(doctor=None))
    )
    assert run("extract", store, source)["tables"][0]["row_count"] == 2
    assert run("emissions --full", store, source)["tables"][0]["row_count"] == 1
    assert len(run("backfill --batches-per-leg 2", store, source)["months"]) == 2
    assert run("emissions", store, source)["tables"][0]["row_count"] == 1

    (tmp_path / "registry.csv").write_text(";".join(HEADER_TO_COLUMN) + "\nDRUG;alfa\n")
    assert run(f"registry --csv {tmp_path}/registry.csv", store) == {"records": 1}

    (tmp_path / "feed").mkdir()
    write_table(
        tmp_path / "feed" / "lines.parquet", "prescription_lines", [(1, 1, "alfa")]
    )
    run(f"stream ingredient-monthly --feed {tmp_path}/feed", store, source)
    assert store.read(INGREDIENT_MONTHLY).count() == 1


def test_land_refresh_and_quality_gate_end_to_end(
    run, source_of, store, tmp_path, capsys
):
    landing_store = Store(store.spark, tmp_path / "landing")
    land_result = run(
        "land --buckets 2",
        landing_store,
        source_of(**build_document_tables(make_document(), make_document(signed="?"))),
    )
    assert [
        row["column_names"] for row in land_result["violations"] if row["violations"]
    ] == ["signed"]
    refresh_result = run(
        f"refresh --only emissions --landed --source {landing_store.root}", store
    )
    assert refresh_result["tables"][0]["row_count"] == 2
    with pytest.raises(SystemExit):
        run(
            "refresh --only emissions --changed --max-shrink-pct 10", store, source_of()
        )
    assert "would shrink from 2 rows to 0" in capsys.readouterr().err


def test_unit_view_doctor_percentages_sum_to_100(run, awkward_published):
    doctors = run("view unit --unit 1", awkward_published.store)["doctors"]
    assert sum(doctor["pct_of_unit"] for doctor in doctors) == pytest.approx(100)


def test_report_is_written_as_parquet(run, spark, awkward_dir, tmp_path):
    output = str(tmp_path / "report")
    cli.main(
        [
            "report",
            "documents.document_kpis",
            "--source",
            awkward_dir,
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 4


def test_check_reconciles_mart_with_source(run, awkward_published, awkward_source):
    result = run("check", awkward_published.store, awkward_source)
    assert result["documents"][0]["difference"] == 0
    assert (
        result["pool"][0]["pools"]
        == awkward_published.table(tables.NUMBER_POOL).count()
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [("view doctor", "needs --doctor"), ("view pool", "has not been published")],
)
def test_usage_errors_exit_with_error_message(run, store, capsys, line, complaint):
    with pytest.raises(SystemExit):
        run(line, store)
    assert complaint in capsys.readouterr().err
