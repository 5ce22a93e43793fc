"""Tests for the command-line interface."""

import pytest

from ledgerlace import cli
from ledgerlace.jobs.catalog import JOBS
from ledgerlace.sources.database import embedded_database
from ledgerlace.sources.stores import read_table
from tests.support import rows, write_tables


@pytest.fixture
def source(tmp_path) -> str:
    clusters = [
        {"id": "A", "component": 1},
        {"id": "B", "component": 1},
        {"id": "C", "component": 2},
    ]
    return write_tables(
        tmp_path / "in", stored_clusters=clusters, flat_txs=[{"txid": "t"}] * 2
    )


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0
        assert "source" in capsys.readouterr().out
