"""The command-line entry publishes a window and prints its manifest."""

from __future__ import annotations

import json
import os

from tallyline.cli import main


def test_reconcile_command(spark, sf001, tmp_path, capsys):
    assert main(["reconcile", "2022-11-01", "2022-11-30", str(tmp_path / "export"),
                 "--data", sf001, "--single-file"]) == 0
    manifest = json.loads(capsys.readouterr().out)
    assert manifest["csv_name"] == "Open lines of cancelled orders 2022-11-01 - 2022-11-30.csv"
    assert os.path.exists(tmp_path / "export" / manifest["csv_name"] / "_SUCCESS")
    assert main(["reconcile", "2022-11-01", "2022-11-30", str(tmp_path / "pages"),
                 "--data", sf001, "--from-pages"]) == 0
    assert json.loads(capsys.readouterr().out)["csv_name"] == manifest["csv_name"]
