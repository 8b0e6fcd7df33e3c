"""The scope of a reconciliation: one system file and an inclusive date range."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.times import DAY_PATTERN


def parse_day(value: str | date | None, name: str) -> date:
    """Parse a yyyy-MM-dd or yyyy/MM/dd date; `name` identifies it in error messages."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not value:
        raise ValueError(f"{name} is required (yyyy-MM-dd or yyyy/MM/dd)")
    if not re.fullmatch(DAY_PATTERN, value):
        raise ValueError(
            f"{name} must be written as yyyy-MM-dd or yyyy/MM/dd, not {value!r}"
        )
    try:
        return date.fromisoformat(value.replace("/", "-"))
    except ValueError:
        raise ValueError(f"{name} is not a real date: {value!r}") from None


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. A reversed range is valid and empty."""

    first: date
    last: date

    @classmethod
    def parse(
        cls, from_date: str | date | None, to_date: str | date | None
    ) -> "Period":
        return cls(
            parse_day(from_date, "the from date"), parse_day(to_date, "the to date")
        )

    def system_rows(self, system: DataFrame) -> DataFrame:
        return system.filter(
            F.col("transactiontime").cast("date").between(self.first, self.last)
        )

    def bank_rows(self, bank: DataFrame) -> DataFrame:
        return bank.filter(F.col("date").between(self.first, self.last))


@dataclass(frozen=True)
class Scope:
    """A filter for the rows of one system file, and the bank rows imported with it, in a period.

    The file and dates are literals in the plan, so both filters are pushed down to Parquet scans.
    """

    file: str | None
    period: Period

    def system_rows(self, system: DataFrame) -> DataFrame:
        return self.period.system_rows(system.filter(F.col("filename") == self.file))

    def bank_rows(self, bank: DataFrame) -> DataFrame:
        return self.period.bank_rows(bank.filter(F.col("reconcilefile") == self.file))


def latest_file(df: DataFrame) -> str | None:
    """Return the maximum `filename`, which is the latest as system files are named by timestamp."""
    latest_row = df.select("filename").orderBy(F.desc("filename")).first()
    return latest_row.filename if latest_row else None
