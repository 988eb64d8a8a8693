"""Predefined queries that take a SparkSession and a directory of input tables and return a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To set the output location or pass your
own tables, call the underlying job in ``cohortvalue.plans``.

Queries that can be expressed in plain SQL are tested against a reference implementation in ``sql/<query>.sql``.
"""

from pathlib import Path
from string import Template

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql(name: str) -> str:
    """Load and expand the DuckDB SQL for a query or shared subquery, which runs against views of the input tables."""
    return expand_sql(next(SQL_FOLDER.rglob(f"{name}.sql")).read_text())


def expand_sql(statement: str) -> str:
    """Replace each ``$name`` placeholder with the named SQL statement as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load_sql(name)})" for name in template.get_identifiers()}
    )
