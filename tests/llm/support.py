"""Small test corpora. All text is generated from random syllables."""

from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import functions as F

from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ka lo mi ne ru sa ti vo be du fa gi ho ju pe zo".split()

# Names that the operators use for intermediate and output columns.
CLASHING_COLUMNS = (
    "count score keep host path print bucket salt salts spans start end words size weight target copies copy "
    "draw pack part place rows_before turn held_back pieces other_doc_id component_id node depth piece first item"
).split()


def generate_text(
    seed: int, word_count: int = 60, syllables: list[str] = SYLLABLES
) -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", "."]) for word in words
    ).capitalize()


def make_df(spark, rows: list[tuple], schema: str):
    return spark.createDataFrame(rows, schema).coalesce(2)


def make_documents_df(spark, texts: list[str | None]):
    """Create a documents DataFrame, using each text's index in `texts` as its id."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


# Covers nulls in every column, empty and very long texts, identical texts and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", "en", "a"),
    (3, " \t\n ", None, "a"),
    (4, generate_text(4), "en", None),
    (5, generate_text(5), "en", "b"),
    (5, generate_text(5), "en", "b"),
    (6, generate_text(5), "en", "b"),
    (None, generate_text(7), "en", "b"),
    (8, generate_text(8, 40_000), "en", "c"),
    (9, "x" * 200_000, "en", "c"),
    (10, "\U0001f600 \x00 İstanbul 漢字", None, "c"),
]


def make_edge_case_documents(spark):
    return with_clashing_columns(make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA))


def make_empty_documents(spark):
    return make_df(spark, [], DOCUMENT_SCHEMA)


def collect_by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def collect_edge_case_results(result_df) -> dict:
    """Collect results for `EDGE_CASE_ROWS` by id, asserting one result per row and identical results for duplicates."""
    rows = result_df.collect()
    assert sorted(row.doc_id or 0 for row in rows) == sorted(
        row[0] or 0 for row in EDGE_CASE_ROWS
    )
    first, second = [row for row in rows if row.doc_id == 5]
    assert first == second
    return {row.doc_id: row for row in rows}


def assert_matches_statement(result_df, sql: str, source: str) -> None:
    """Run `sql` in DuckDB over the tables in `source` and assert that `result_df` matches on the returned columns."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.sql(
                f"CREATE TABLE {table} AS FROM '{Path(source, table)}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(result_df.select(*expected.columns), expected.fetchall())


def uses_python_workers(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
