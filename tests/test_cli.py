"""End-to-end CLI tests covering tenant onboarding and routine operations."""

import pytest

from readerbase.cli import main
from readerbase.sources.feeds import Feeds
from readerbase.sources.schemas import AFFILIATE_CLICKS, WEB_EVENTS
from tests.support import values


@pytest.fixture
def run(spark, tmp_path, warehouse):
    def run_command(*args):
        tenant_args = [
            "--warehouse",
            str(tmp_path / "warehouse"),
            "--tenant",
            warehouse.tenant,
        ]
        return main([*map(str, args), *tenant_args])

    return run_command


def test_workflow_from_initial_load_to_rollback(
    run, warehouse, data_dir, tmp_path, capsys
):
    settings_path = tmp_path / "tenant.toml"
    settings_path.write_text(
        "[clustering]\nk_min = 7\nk_max = 8\n[quality]\ncoverage_tolerance = 0.5"
    )

    assert run("load", "--feeds", data_dir, "--truncate") == 0
    assert "rows_conflicting" in capsys.readouterr().out
    assert run("build-features") == 0
    assert run("validate") == 1
    assert run("validate", "--settings", settings_path) == 0
    assert run("discover-k") == 0
    assert run("select-model", "--settings", settings_path) == 0
    assert run("deploy-model", "--settings", settings_path) == 0
    assert run("weekly", "--feeds", data_dir, "--as-of", "2026-06-08") == 0
    selected_k = warehouse.note("selected_model")["clusters"]
    fitted_models = values(warehouse.read("fitted_models"), "run_id", "clusters")
    assert fitted_models == [(1, selected_k), (2, selected_k)]

    assert run("rescore", 1) == 0
    assert run("rescore", 99) == 1
    capsys.readouterr()
    assert run("export-cache") == 0
    assert capsys.readouterr().out.split() == warehouse.folders("persona_cache_export")


def test_daily_maintenance_commands(
    spark, run, warehouse, awkward_dir, tmp_path, capsys
):
    assert run("refresh", "--feeds", awkward_dir) == 0
    assert run("adopt", "feature_store", f"{awkward_dir}/prior_store.parquet") == 0
    initial_count = warehouse.read("affiliate_clicks").count()

    user_id = (
        warehouse.read("user_accounts").filter("user_id LIKE 'u_'").first().user_id
    )
    (tmp_path / "exports").mkdir()
    click_line = f"new,{user_id},shop,,2026-06-02 08:00:00,,,"
    (tmp_path / "exports/clicks.csv").write_text(f"header\n{click_line}\n")
    assert run("ingest", "affiliate", "--landing", tmp_path / "exports") == 0
    Feeds(spark, awkward_dir).raw(AFFILIATE_CLICKS).write.parquet(
        str(tmp_path / "clicks")
    )
    assert run("stream", "commerce", "--landing", tmp_path / "clicks") == 0
    assert run("compact", "affiliate_clicks") == 0
    assert warehouse.read("affiliate_clicks").count() == initial_count + 1

    assert run("stitch") == 0
    assert (
        run("timeline", user_id, "--first", "2026-05-01", "--last", "2026-05-31") == 0
    )
    assert "position" in capsys.readouterr().out
    assert run("erase", "--feeds", awkward_dir, "--everywhere") == 0
    capsys.readouterr()
    assert run("superseded") == 0
    assert capsys.readouterr().out.split() == warehouse.superseded_folders() != []


def test_commands_on_provisioned_tenant(
    spark, run, warehouse, awkward_dir, tmp_path, capsys
):
    assert run("provision", "--prefix", "cli_", "--key-partitions", 2) == 0
    assert run("adopt", "feature_store", f"{awkward_dir}/prior_store.parquet") == 0
    for table in ("user_accounts", "model_runs"):
        assert run("adopt", table, f"{awkward_dir}/{table}.parquet") == 0
    Feeds(spark, awkward_dir).raw(WEB_EVENTS).write.parquet(str(tmp_path / "hits"))
    (tmp_path / "offers.toml").write_text("[upsell]\nmin_score = 0\nsignal_event = 'a'")
    for job in ("web-features", "upsell"):
        options = (
            "--landing",
            tmp_path / "hits",
            "--settings",
            tmp_path / "offers.toml",
        )
        assert run("stream", job, *options) == 0
    capsys.readouterr()
    assert run("sql", "SELECT count(*) FROM cli_gazette.web_events") == 0
    assert "|150 " in capsys.readouterr().out
    assert run("export-records", "u0") == 0
    assert capsys.readouterr().out.split() == warehouse.folders("reader_records")
    date_range_args = ("--first", "2026-06-01", "--last", "2026-06-30")
    assert run("backfill-history", "--feeds", awkward_dir, *date_range_args) == 0
    assert run("micro-segments", "--min-share", 0.5) == 0
    for table in ("web_profiles", "reader_records", "persona_spells", "micro_segments"):
        assert not warehouse.read(table).isEmpty()


def test_errors_and_failed_quality_gates_return_nonzero_exit_code(
    run, warehouse, planted_dir, tmp_path
):
    assert run("load", "--feeds", tmp_path / "missing") == 1
    assert warehouse.tables() == []
    (tmp_path / "strict.toml").write_text("[clustering]\nmin_silhouette = 1.0")
    assert run("adopt", "feature_store", f"{planted_dir}/prior_store.parquet") == 0
    assert run("segment", "--settings", tmp_path / "strict.toml") == 1


def test_query_prints_result_or_writes_parquet(spark, data_dir, tmp_path, capsys):
    assert main(["query", "persona_distribution", "--feeds", data_dir]) == 0
    assert "sports_focused" in capsys.readouterr().out
    output_args = ["--output", str(tmp_path / "top")]
    assert main(["query", "top_events", "--feeds", data_dir, *output_args]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
