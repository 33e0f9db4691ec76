"""Reference SQL statements for the named queries, in DuckDB's dialect.

They define the expected results for the tests and are written for clarity rather than scale.
A first line of ``-- uses: a, b`` declares a statement's dependencies on other statements.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_USES_PREFIX = "-- uses:"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").exists()


def load_statement(name: str) -> str:
    """Build a self-contained statement over the input tables, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
            if sql.startswith(_USES_PREFIX):
                for dependency in (
                    sql.splitlines()[0].removeprefix(_USES_PREFIX).split(",")
                ):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
