"""Reference DuckDB SQL that the tests use to verify query results.

Each file in ``sql/`` defines one result and is written for clarity rather than scale. Leading directives of
the form ``-- uses: a, b as c`` declare the other files it reads as tables; ``as`` aliases a dependency so
that it shadows an input table in all subsequent CTEs.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a self-contained statement for query ``name`` over the input tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str | None = None) -> None:
        sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
        while sql.startswith(_USES_DIRECTIVE):
            directive, _, sql = sql.partition("\n")
            for dependency in directive.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(*dependency.strip().split(" as "))
        ctes.setdefault(alias or query_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
