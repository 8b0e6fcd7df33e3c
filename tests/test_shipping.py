"""Test that the package is shipped to Python workers when it is only on the driver's path."""

import os
import subprocess
import sys
from pathlib import Path

from tests.support import write_files

APPLICATION = """
import sys
sys.path.insert(0, sys.argv[1])
from tieout.session import build_session
from tieout.sources.books import Books
from tieout.sources.paths import SharedPath
from tieout.streaming.imports import SystemFileImport

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
print(SystemFileImport(Books(spark, "books"), SharedPath(spark, "in")).catch_up().first().filename)
"""


def test_file_stream_runs_outside_repo_with_relative_paths(tmp_path):
    write_files(tmp_path / "in", {"_1.csv": ["a,1,,"]})
    command = [sys.executable, "-c", APPLICATION, str(Path(__file__).parents[1])]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.stdout.splitlines()[-1:] == ["_1.csv"], result.stderr[-2000:]
