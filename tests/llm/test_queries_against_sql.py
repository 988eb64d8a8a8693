"""Tests that corpus queries with a SQL equivalent match DuckDB's results. The edge-case texts are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortvalue.llm import queries
from tests.llm.support import generate_text
from tests.support import assert_rows

QUERY_NAMES = sorted(path.stem for path in queries.SQL_FOLDER.glob("*.sql"))

# Output columns absent from the reference SQL. The operator's own tests check them against brute force.
NON_SQL_COLUMNS = {"repeat_removal": ["n_passage_words", "has_repeats", "text"]}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    passage = generate_text(120, 1)
    question = generate_text(14, 2)
    texts = [
        None,
        "",
        " \t\n\n",
        passage,
        passage,
        f"{generate_text(30, 3)} {passage} é😀 {generate_text(30, 4)}\n{passage}",
        f"{generate_text(40, 5)}, {question.upper()}! {generate_text(40, 6)} Grüße, Welt",
        "ü" * 201,
        "again " * 400,
        "# a | b\r\n# a | b\r\n# a | b",
        f"{generate_text(251, 7)} {generate_text(20_000, 8)} {generate_text(251, 7)}",
    ]
    items = {
        "item_id": [2, 10, 10, 3, 4, None],
        "text": [question, question, "grüße welt", "", None, "Again"],
    }
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        folder / "documents.parquet",
    )
    pq.write_table(pa.table(items), folder / "benchmark.parquet")
    return str(folder)


@pytest.mark.parametrize("name", QUERY_NAMES)
@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    folder = request.getfixturevalue(tables)
    result = getattr(queries, name)(spark, folder)
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark"):
            conn.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        expected = conn.sql(queries.get_query_sql(name))
        assert result.columns == expected.columns + NON_SQL_COLUMNS.get(name, [])
        assert_rows(result.select(*expected.columns), expected.fetchall())
