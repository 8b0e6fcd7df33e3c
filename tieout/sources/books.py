"""Versioned storage for the tables that persist across runs, under one root directory.

Plain Parquet has no atomic multi-file writes, so new directories become visible only once a small
versioned manifest references them. A single manifest covers all tables. An interrupted job leaves
at worst orphaned directories. Nothing is overwritten or deleted.

    <books>/<table>/data-<id>/part=<hash>/    data files for one partition
    <books>/_versions/000000/00000007.json    manifest listing the directories in version 7
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tieout import schemas
from tieout.scope import Scope, latest_file
from tieout.sources.csv_in import rejected_files
from tieout.sources.paths import Location, SharedPath
from tieout.sources.table import Part, Table, TableSpec

LEDGER = TableSpec(
    "system_trx", schemas.SYSTEM_TRX, ["trxid"], "filename", ["transactiontime"]
)
STATEMENTS = TableSpec(
    "bank_trx", schemas.BANK_TRX, ["uniqueidentifier"], "reconcilefile", ["date"]
)
# Partitioned by the `file` of the run that created each entry, which is null for base data.
PAIR_MAP = TableSpec(
    "reconciliation_map",
    schemas.schema(*schemas.RECONCILIATION_MAP, file=schemas.TEXT),
    ["trxid"],
    "file",
)
QUARANTINE = {
    side: TableSpec(
        f"bad_{side}_lines", schemas.BAD_LINES, ["filename", "line_no"], "filename"
    )
    for side in (schemas.SYSTEM, schemas.BANK)
}
_VERSIONS = "_versions"


class ConcurrentCommitError(RuntimeError):
    """Another job modified a table after this job opened it. Retry the job."""


class Step(NamedTuple):
    """Identifies a write that may be retried after a restart, such as a streaming micro-batch."""

    writer: str
    number: int


class Books:
    """A store of tables, each created on first commit and supporting one writer at a time.

    `start_from` is a directory with existing `system_trx.parquet`, `bank_trx.parquet` and
    `reconciliation_map.parquet`. A new store references these as base data without copying them.
    """

    def __init__(
        self, spark: SparkSession, folder: Location, start_from: Location | None = None
    ):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.start_from = SharedPath(spark, start_from) if start_from else None

    def table(self, spec: TableSpec) -> Table:
        """Return the table's latest snapshot, which is isolated from later commits."""
        entry = self._manifest()["tables"].get(spec.name)
        return (
            self._table(spec.name, entry)
            if entry
            else Table(self.folder / spec.name, spec)
        )

    def tables(self) -> dict[str, Table]:
        """Return the latest snapshot of every table, keyed by name."""
        entries = self._manifest()["tables"]
        return {name: self._table(name, entries[name]) for name in sorted(entries)}

    def exist(self) -> bool:
        return (self.folder / _VERSIONS).exists()

    def commit(self, *tables: Table, step: Step | None = None) -> None:
        """Commit table snapshots atomically. Other jobs may commit other tables concurrently."""
        while True:
            manifest = self._manifest()
            updates = {}
            for table in tables:
                current_entry = manifest["tables"].get(table.spec.name, {"version": 0})
                if current_entry["version"] != table.version:
                    raise ConcurrentCommitError(
                        f"{table.folder} has changed since it was opened"
                    )
                if current_entry != (new_entry := _manifest_entry(table)):
                    updates[table.spec.name] = new_entry | {
                        "version": table.version + 1
                    }
            next_manifest = {
                "version": manifest["version"] + 1,
                "tables": manifest["tables"] | updates,
                "steps": manifest["steps"]
                | ({step.writer: step.number} if step else {}),
            }
            if not (updates or step) or self._publish(next_manifest):
                return

    def has_committed(self, step: Step) -> bool:
        return self._manifest()["steps"].get(step.writer, -1) >= step.number

    def unused_folders(self) -> Iterator[SharedPath]:
        """Yield directories left by older versions or interrupted jobs.

        Call this only when no job is writing.
        """
        tables = self.tables()
        in_use = {
            part.path.split("/")[0] for table in tables.values() for part in table.parts
        }
        for table in tables.values():
            yield from (
                table.folder / name
                for name in table.folder.names()
                if name not in in_use
            )
        versions_dir = self.folder / _VERSIONS
        yield from (versions_dir / shard for shard in versions_dir.folder_names()[:-2])

    def latest_file(self) -> str | None:
        """Return the maximum file name in the ledger, scanning only the base data."""
        ledger = self.table(LEDGER)
        latest_base_file = (
            latest_file(ledger.holding([]).read()) if ledger.base else None
        )
        return max({latest_base_file, *ledger.partitions} - {None}, default=None)

    def rows_in(self, scope: Scope) -> tuple[DataFrame, DataFrame]:
        """Return the transactions and statement rows in scope, pruning other runs' partitions."""
        system, bank = (
            self.table(spec).holding([scope.file]) for spec in (LEDGER, STATEMENTS)
        )
        return scope.system_rows(system.read()), scope.bank_rows(bank.read())

    @property
    def reports(self) -> SharedPath:
        """The default output directory for reports."""
        return self.folder / "reports"

    @property
    def system(self) -> DataFrame:
        """The ledger: the company's own transactions."""
        return self.table(LEDGER).read()

    @property
    def bank(self) -> DataFrame:
        """The statement rows of all banks."""
        return self.table(STATEMENTS).read()

    @property
    def pair_map(self) -> DataFrame:
        """The mapping from each transaction to its most recently matched statement row."""
        return self.table(PAIR_MAP).read().drop("file")

    @property
    def bad_lines(self) -> DataFrame:
        """The quarantined system and bank lines from each file's latest delivery."""
        system_df, bank_df = (self.table(spec).read() for spec in QUARANTINE.values())
        return system_df.unionByName(bank_df)

    @property
    def rejected_files(self) -> DataFrame:
        """A summary of the files rejected for containing invalid lines."""
        return rejected_files(self.bad_lines)

    def _table(self, name: str, entry: dict) -> Table:
        spec = TableSpec(name, StructType.fromJson(entry["schema"]), *entry["layout"])
        parts = tuple(Part(*part) for part in entry["parts"])
        state = entry["base"], parts, entry["note"], entry["version"]
        return Table(self.folder / name, spec, *state)

    def _manifest(self) -> dict:
        """Load the latest manifest, or build the initial one if nothing has been committed.

        Manifests are sharded 100 per directory to keep listings small.
        """
        versions_dir = self.folder / _VERSIONS
        for shard in reversed(versions_dir.folder_names()):
            if names := [
                name
                for name in (versions_dir / shard).names()
                if name.endswith(".json")
            ]:
                return json.loads((versions_dir / f"{shard}/{names[-1]}").read_text())
        initial_entries = {}
        for spec in (LEDGER, STATEMENTS, PAIR_MAP) if self.start_from else ():
            base_path = self.start_from.glob(f"{spec.name}.parquet")
            initial_entries[spec.name] = _manifest_entry(
                Table(self.folder, spec, base_path)
            )
        return {"version": 0, "tables": initial_entries, "steps": {}}

    def _publish(self, manifest: dict) -> bool:
        """Write the manifest atomically. Return False if another job wrote this version first."""
        version = manifest["version"]
        path = self.folder / f"{_VERSIONS}/{version // 100:06d}/{version:08d}.json"
        return path.create_once(json.dumps(manifest))


def _manifest_entry(table: Table) -> dict:
    return {
        "schema": table.spec.schema.jsonValue(),
        "layout": [
            list(table.spec.key),
            table.spec.partition_by,
            list(table.spec.cluster_by),
        ],
        "base": table.base,
        "parts": list(map(list, table.parts)),
        "note": table.note,
        "version": table.version,
    }
