"""Test every query on corpora whose texts are all null or contain invalid UTF-8."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from drainfeed.llm import queries
from tests.llm.support import make_df, generate_text

PER_DOCUMENT_QUERIES = (
    queries.document_quality,
    queries.near_duplicates,
    queries.shard_assignments,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.personal_data_report,
    queries.secrets_report,
    queries.document_languages,
)


# The second text is intentionally invalid UTF-8.
@pytest.mark.parametrize(
    "text", ["NULL", "X'61FF20C32031E282'"], ids=["only nulls", "broken bytes"]
)
def test_queries_return_a_result_for_every_document(spark, text):
    source = {
        "documents": spark.range(0, 12, 1, 2).selectExpr(
            "id AS doc_id",
            f"string({text}) AS text",
            "'en' AS lang",
            "string(NULL) AS source",
        ),
        "labels": make_df(spark, [(1, 1)], "doc_id long, quality int"),
        "benchmark": make_df(
            spark, [(1, generate_text(1)), (2, None)], "item_id long, text string"
        ),
    }

    def collect_doc_ids(query) -> list[int]:
        rows = query(spark, source).collect()
        return sorted(
            doc_id
            for row in rows
            for doc_id in (
                [row.doc_id] if query in PER_DOCUMENT_QUERIES else row.doc_ids
            )
        )

    with ThreadPoolExecutor(4) as pool:
        ids_per_query = list(
            pool.map(collect_doc_ids, [*PER_DOCUMENT_QUERIES, queries.packed_sequences])
        )
    assert ids_per_query == [list(range(12))] * len(ids_per_query)
