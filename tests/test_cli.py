"""End-to-end CLI tests, from sample file generation to reports."""

import re
import shlex
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import read_csv
from tieout.cli import main
from tieout.queries.catalog import discover_jobs


@pytest.fixture
def tieout(spark, capsys, tmp_path):
    """Provide a CLI runner that expands ~ to tmp_path and returns the exit code and output."""

    def run_command(command):
        exit_code = main(
            [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
        )
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_end_to_end_workflow_on_sample_data(tieout, tmp_path):
    date_args = "--from 2025/03/29 --to 2025-03-30"
    assert (
        tieout("sample --out ~/in --until 2025-03-30T00:00 --days 1 --size 900")[0] == 0
    )
    exit_code, output = tieout(
        f"run --books ~/b --system ~/in/system_trx --bank ~/in/bank_trx {date_args}"
    )
    processed, matched, unmatched = map(
        int, re.findall(r"Total number .* (\d+)\n", output)
    )
    assert exit_code == 0 and processed == 900 == matched + unmatched and matched > 100
    assert len(read_csv(tmp_path / "b/reports/missing_system_trx.csv")) == unmatched
    bank_files, report_files = (
        tmp_path.glob(p) for p in ("in/bank_trx/*.csv", "b/reports/*_bank_*.csv")
    )
    assert len(read_csv(*bank_files)) == matched + len(read_csv(*report_files))

    assert tieout("compact --books ~/b")[0] == 0
    assert "reconciliation_map: version 1" in tieout("show --books ~/b")[1]
    assert tieout(f"reconcile --books ~/b {date_args}") == (0, output)
    assert (
        tieout("job largest_open_items --tables ~/b --set count=3 --out ~/top")[0] == 0
    )
    assert pq.read_table(tmp_path / "top").num_rows == 3 * 5

    [system_file] = tmp_path.glob("in/system_trx/*.csv")
    output = tieout(
        f"compare --system {system_file} --bank ~/in/bank_trx {date_args} --reports ~/r"
    )[1]
    metrics = {
        name: int(count) for name, count in re.findall(r"(\w+) +(\d+)\n", output)
    }
    assert metrics["matched"] - metrics["inexact_pairs"] == matched

    assert tieout("watch system-files --books ~/live --system ~/in/system_trx")[0] == 0
    assert "2025-03-29" in tieout("show --books ~/live system_trx")[1]


def test_every_job_is_documented_in_cli_and_readme(tieout):
    descriptions = dict(line.split(": ", 1) for line in tieout("job")[1].splitlines())
    assert (
        descriptions.keys() == discover_jobs().keys()
        and "None" not in descriptions.values()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in descriptions if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "run --books ~/b --system ~ --bank ~ --from soon --to 2025-03-01",
            "from date must be",
        ),
        ("reconcile --books ~/b --from 2025-03-01 --to 2025-03-01", "no books in"),
        ("job nothing --tables ~", "no job is called"),
        ("job match_pairs --tables ~", "system_trx.parquet"),
        ("job match_pairs", "--tables is required"),
        ("job match_pairs --tables ~ --set colour=red", "has no parameter"),
        (
            "job match_within_tolerance --tables ~ --set tolerance=much",
            "written like 0.02",
        ),
        ("watch pairs --books ~/b --system ~", "--bank is required"),
    ],
)
def test_invalid_usage_exits_with_error_message(tieout, command, message):
    exit_code, output = tieout(command)
    assert exit_code == 2 and message in output
