"""Reference DuckDB SQL that defines each query's expected result, stored next to its code."""

from importlib.resources import files


def equivalent_sql(package: str, query: str) -> str:
    """The SQL for ``fleetvitals.<package>.queries.<query>``, over views named after the tables."""
    return (files(f"fleetvitals.{package}") / "sql" / f"{query}.sql").read_text(
        encoding="utf-8"
    )


def queries_with_sql(package: str) -> list[str]:
    """Return the sorted names of the package's queries that have reference SQL."""
    folder = files(f"fleetvitals.{package}") / "sql"
    return sorted(entry.name.removesuffix(".sql") for entry in folder.iterdir())
