"""Roll back a run that was imported by mistake."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.plans.items import all_items
from tieout.plans.pair_map import entries_referencing
from tieout.session import run_concurrently
from tieout.sources.books import LEDGER, PAIR_MAP, STATEMENTS, Books
from tieout.sources.scratch import scratch_scope
from tieout.sources.table import Table, TableSpec

TABLES = (LEDGER, STATEMENTS, PAIR_MAP)


def audit_copy(spec: TableSpec) -> TableSpec:
    """Return the spec of the audit table that stores rows withdrawn from `spec`."""
    return replace(spec, name=f"withdrawn_{spec.name}")


def withdraw_run(books: Books, filename: str) -> None:
    """Move the rows imported with a system file, and their pair map entries, to audit tables.

    The operation is idempotent and atomic across all tables. Other runs' rows aren't rewritten,
    and the withdrawn ids can be imported again.
    """
    (ledger, system_audit, system), (statements, bank_audit, bank) = run_concurrently(
        books.spark,
        lambda: _archive_run_rows(books, LEDGER, filename),
        lambda: _archive_run_rows(books, STATEMENTS, filename),
    )
    pair_map = books.table(PAIR_MAP)
    with scratch_scope(books.spark):
        entries, runs = pair_map.located(
            entries_referencing(all_items(system, bank), pair_map.read())
        )
        map_tables = run_concurrently(
            books.spark,
            lambda: pair_map.without(entries, runs),
            lambda: books.table(audit_copy(PAIR_MAP)).appended(entries),
        )
    books.commit(ledger, system_audit, statements, bank_audit, *map_tables)


def row_statuses(books: Books) -> DataFrame:
    """Return every ledger, bank and pair map row with a status of 'kept' or 'withdrawn'."""
    status_dfs = []
    for status, specs in (("kept", TABLES), ("withdrawn", map(audit_copy, TABLES))):
        system, bank, pair_map = (books.table(spec).read() for spec in specs)
        entries = pair_map.select(F.lit("map"), "trxid", "uniqueidentifier")
        rows = all_items(system, bank).unionByName(
            entries.toDF("side", "id", "partner_id"), True
        )
        status_dfs.append(
            rows.withColumns({"source": F.col("side"), "status": F.lit(status)})
        )
    columns = ["source", "id", "status", "file", "amount", "partner_id"]
    return reduce(DataFrame.union, status_dfs).select(columns)


def _archive_run_rows(
    books: Books, spec: TableSpec, filename: str
) -> tuple[Table, Table, DataFrame]:
    """Return the table without the run, the audit table with it appended, and the run's rows."""
    table = books.table(spec)
    audit = books.table(audit_copy(spec))
    affected = table.holding([filename])
    is_withdrawn = table.partition.eqNullSafe(filename)
    updated_audit = audit.appended(affected.read().filter(is_withdrawn))
    archived = updated_audit.apart_from(audit)
    if archived.parts:
        if affected.base and table.holding([]).read().filter(is_withdrawn).isEmpty():
            affected = replace(affected, base=None)
        table = table.swapped(affected, lambda df: df.filter(~is_withdrawn))
    return table, updated_audit, archived.read()
