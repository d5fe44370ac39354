"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.catalog import JOBS, STREAMS
from tests.compare import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_sql_and_reports_use_tariff_configured_at_load(
    feeds, warehouse, tmp_path, capsys
):
    feeds.parents()
    feeds.order()
    feeds.delivery(rate=3)
    config_path = tmp_path / "tariff.toml"
    config_path.write_text(
        "[tariff]\ntiers = [{below = 3.5, percent = 1, minimum = 77}, {percent = 2, minimum = 88}]"
    )
    warehouse_args = ["--warehouse", warehouse.root]
    assert (
        cli.main(
            [
                "load",
                "--source",
                feeds.write(),
                "--config",
                str(config_path),
                *warehouse_args,
            ]
        )
        == 0
    )
    assert cli.main(["compact", *warehouse_args]) == 0

    def capture_output(*command):
        capsys.readouterr()
        assert cli.main([*command, *warehouse_args]) == 0
        return capsys.readouterr().out

    query = "SELECT courier_name || ' gets ' || courier_reward_sum FROM Courier_Ledger"
    assert "Rider gets 77.00" in capture_output("sql", query)
    assert "77.0000" in capture_output("job", "tiered_payout")
    assert "cdm/courier_ledger" in capture_output("status")
    assert "cdm/courier_ledger/_load=000000001-" in capture_output("unused")
    with pytest.raises(SystemExit, match="needs --source"):
        cli.main(["job", "dm_users", *warehouse_args])


def test_audit_fails_on_nonexistent_warehouse_path(tmp_path):
    with pytest.raises(SystemExit, match="Nothing has been loaded"):
        cli.main(["audit", "--warehouse", str(tmp_path / "warehuose")])


def test_every_job_and_stream_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert [name for name in (*JOBS, *STREAMS) if f"| `{name}`" not in docs_text] == []
