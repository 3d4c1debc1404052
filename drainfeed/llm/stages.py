"""Pipeline stages from raw documents to training sequences. Each applies an operator to the previous stage's output.

A stage computes its decisions on a narrow projection and shuffles the text at most once, to join them back. All
stages except packing preserve every input column, regardless of its name. Empty input produces empty output, and a
null `doc_id` is treated like any other id. Null, empty and very long texts and ties are handled as in the operators.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drainfeed.llm.decontamination import find_benchmark_matches
from drainfeed.llm.frames import null_safe_join, shuffle_hash_join, unique_column_name
from drainfeed.llm.mixing import replicate_documents, word_count
from drainfeed.llm.packing import pack_tokens
from drainfeed.llm.quality import score_quality
from drainfeed.llm.queries import load_corpus_table, site_address, build_weighted_mix
from drainfeed.llm.simhash import group_near_duplicates
from drainfeed.sources.folders import materialize
from drainfeed.sources.tables import Source


def drop_low_quality(
    spark: SparkSession, documents: DataFrame, source: Source
) -> DataFrame:
    """Drop all rows for each `doc_id` that the quality classifier rejects. If no labels apply, keep everything."""
    scores = score_quality(
        documents, load_corpus_table(spark, source, "labels"), site_address(documents)
    )
    return shuffle_hash_join(
        documents, scores.filter("NOT keep").select("doc_id").distinct(), "left_anti"
    )


def drop_near_duplicates(
    spark: SparkSession, documents: DataFrame, source: Source
) -> DataFrame:
    """Deduplicate by keeping the smallest `doc_id` in each SimHash group. Null and blank texts share a group.

    For rows with the same `doc_id`, keep the first when ordered by text and then by all columns.
    """
    decisions = group_near_duplicates(documents).groupBy("doc_id")
    decisions = decisions.agg(
        F.expr("any(doc_id <=> component_id) AS stays"), F.count("*").alias("row_count")
    )
    affected_ids = materialize(decisions.filter("NOT stays OR row_count > 1"))
    unaffected_docs = shuffle_hash_join(
        documents, affected_ids.select("doc_id"), "left_anti"
    )
    duplicate_ids = affected_ids.filter("stays").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    row_number_col = unique_column_name(documents, "turn")
    order = [F.asc_nulls_last("text"), F.to_json(F.struct("*"))]
    return unaffected_docs.union(
        null_safe_join(documents, duplicate_ids, "doc_id", "left_semi")
        .withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(order)),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, source: Source
) -> DataFrame:
    """Drop all rows for each `doc_id` whose text contains a copy of a benchmark item."""
    matches = find_benchmark_matches(
        documents, load_corpus_table(spark, source, "benchmark")
    )
    # There are often few matches. Materialize them so Spark knows their size and shuffles the text only if needed.
    return null_safe_join(
        documents,
        materialize(matches.select("doc_id").distinct()),
        "doc_id",
        "left_anti",
    )


def mix_to_weights(
    spark: SparkSession, documents: DataFrame, source: Source
) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the mix. Rows with the same `doc_id` are sampled together."""
    sizes = documents.select(
        "doc_id", "source", word_count("text").alias("size")
    ).groupBy("doc_id")
    return replicate_documents(
        documents,
        build_weighted_mix(
            sizes.agg(F.min("source").alias("source"), F.sum("size").alias("size"))
        ),
    )


def pack_sequences(
    spark: SparkSession, documents: DataFrame, source: Source
) -> DataFrame:
    """Pack the documents into rows of token ids, preserving duplicates."""
    return pack_tokens(documents)
