"""Built-in jobs over a folder of tables; see `tieout.sources.dataset` for the folder layout.

Each job takes a session and the folder, and returns a DataFrame. Defaults for other parameters are
in `defaults`. Plain Parquet tables are never modified: unless the folder contains a `Books` store,
a job writes to a new folder under `spark.checkpoint.dir`.

`sql/` contains DuckDB reference queries for most jobs. They favor readability over scalability,
and the tests compare job output against them.
"""

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """Return the query in `<name>.sql`, prefixed with the shared CTEs."""
    cte_paths = dict.fromkeys(
        [SQL_FOLDER / "shared_terms.sql", folder / "shared_terms.sql"]
    )
    ctes = ",\n".join(path.read_text("utf-8") for path in cte_paths)
    statement = (folder / f"{name}.sql").read_text("utf-8")
    return f"WITH\n{ctes}SELECT * FROM (\n{statement})"
