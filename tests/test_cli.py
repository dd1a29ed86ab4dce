"""The command line runs a report and a job."""

import os

from larder.__main__ import main
from tests.conftest import data_dir


def test_report_and_job(spark, scratch, capsys):
    assert main(["report", "pending_skus", "--tables", data_dir("sf0.001")]) == 0
    assert "sku" in capsys.readouterr().out
    args = ["replay_rejected", "--tables", data_dir("sf0.001"), "--warehouse", os.path.join(scratch, "wh"), "--now", "2025-01-01T00:00:00"]
    assert main(args) == 0
    assert "replayed=" in capsys.readouterr().out
