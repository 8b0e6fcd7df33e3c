"""Test reconciling explicit input files without stored tables. The malformed line is synthetic."""

from decimal import Decimal

import pytest

from tests.support import read_csv, write_files
from tieout.plans.named_files import reconcile_files

FILES = {
    "ledger.csv": [
        "exact,10,CREDIT,2025-03-04 10:00:00",
        "near,20,CREDIT,2025-03-04 11:00:00",
        "near,99,CREDIT,2025-03-04 11:00:00",
        "alone,30,CREDIT,2025-03-04 12:00:00",
        "blank,,DEBIT,2025-03-04 09:00:00",
        "late,5,DEBIT,2025-03-05 00:00:00",
    ],
    "alpha_1.csv": ["a1,10,2025-03-04", "a2,19.25,2025-03-04"],
    "beta_1.csv": ["b1,-7,2025-03-04"],
    "gamma_1.csv": ["g1,30,2025-03-04", "g2,oops,"],
    "unnamed_1.csv": ["u1,30,2025-03-04"],
}


@pytest.fixture
def parameters(tmp_path):
    write_files(tmp_path, FILES)
    return {
        "system_file": tmp_path / "ledger.csv",
        "bank_files": [
            tmp_path / f"{bank}_1.csv" for bank in ("alpha", "beta", "gamma")
        ],
        "from_date": "2025-03-04",
        "to_date": "2025-03-04",
        "reports_folder": tmp_path / "reports",
    }


def test_matches_exact_and_inexact_pairs_and_writes_reports(any_spark, parameters):
    folder = parameters["reports_folder"]
    write_files(folder, {"missing_bank_trx_earlier.csv": ["old"]})
    assert reconcile_files(any_spark, **parameters).collect() == [
        (4, 2, 1, 2, 1, Decimal("0.75"))
    ]
    reports = {
        p.stem: [list(row.values()) for row in read_csv(p)]
        for p in folder.glob("*.csv")
    }
    assert {name: [row[0] for row in rows] for name, rows in reports.items()} == {
        "missing_system_trx": ["blank", "alone"],
        "missing_bank_trx_alpha": [],
        "missing_bank_trx_beta": ["b1"],
        "inexact_pairs": ["near"],
        "rejected_files": ["bank"],
        "summary": ["4"],
    }
    assert reports["inexact_pairs"][0][-3:] == ["20.00", "19.25", "0.75"]


@pytest.mark.parametrize(
    "missing", ["system_file", "bank_files", "from_date", "to_date", "reports_folder"]
)
def test_missing_parameter_raises(spark, parameters, missing):
    with pytest.raises(ValueError, match="is required"):
        reconcile_files(spark, **parameters | {missing: None})
    assert not parameters["reports_folder"].exists()
