"""Queries that run the corpus operators on a source folder's tables with the production parameters.

The tables are `documents` (doc_id, text, lang, source, and optionally url), `labels` (doc_id, quality), `benchmark`
(item_id, text), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drainfeed.llm import personal_data, secret_scan
from drainfeed.llm.decontamination import find_benchmark_matches, flag_contaminated
from drainfeed.llm.frames import compute_id_list_digests, add_global_rank
from drainfeed.llm.language import identify_languages, train_language_models
from drainfeed.llm.lexical_search import bm25_search
from drainfeed.llm.mixing import mix_sources, word_count
from drainfeed.llm.neighbours import find_nearest_neighbours
from drainfeed.llm.packing import write_packed
from drainfeed.llm.prefix_trie import number_turns, build_prefix_trie
from drainfeed.llm.quality import score_quality
from drainfeed.llm.sharding import assign_shards
from drainfeed.llm.simhash import group_near_duplicates
from drainfeed.llm.token_counts import count_tokens
from drainfeed.sources.folders import frees_scratch, materialize, create_scratch_folder
from drainfeed.sources.tables import Source, Tables

SHARD_COUNT = 24

# Weights are assigned round-robin to sources sorted by name. The mix is 1.5 times the corpus size and includes
# each document at most twice. MAX_MISS is the relative tolerance on each source's target.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2
MAX_MISS = 0.002

# Sampling interval for query vectors, and the number of neighbours returned per query.
QUERY_STEP, NEIGHBOUR_COUNT = 20, 20

# Number of documents retrieved per benchmark item.
SEARCH_DEPTH = 50

# Size of the model's context window, in tokens.
CONTEXT_TOKENS = 2048


def load_corpus_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    tables = Tables(spark, source)
    location = tables.location(name)
    return (
        location
        if isinstance(location, DataFrame)
        else tables.on_all_cores(name, spark.read.parquet(location))
    )


def site_address(documents: DataFrame) -> Column:
    """Return a document's `url`, falling back to its `source`, which is treated as a host with a single path."""
    columns = {name.lower() for name in documents.columns}
    return F.coalesce(
        *[F.col(name).cast("string") for name in ("url", "source") if name in columns],
        F.lit(""),
    )


def build_weighted_mix(sizes: DataFrame) -> DataFrame:
    """Run `mix_sources` with `SOURCE_WEIGHTS` assigned round-robin to sources in code point order, nulls last."""
    sizes = materialize(sizes)
    sources = add_global_rank(
        sizes.select("source").distinct(), F.asc_nulls_last("source")
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("rank") % len(SOURCE_WEIGHTS)]
    return mix_sources(
        sizes,
        sources.withColumn("weight", weight),
        MIX_SHARE,
        MAX_REPEATS,
        max_miss=MAX_MISS,
    )


def _build_span_report(
    findings: DataFrame, kinds: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Summarize each document: rule match counts by kind and their digest, all spans, and the learned span count."""

    def to_sort_struct(span: Column) -> Column:
        sort_keys = {
            "kind": F.array_position(F.lit(list(kinds)), span.kind),
            "start": span.start,
            "end": span.end,
        }
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            *[sort_keys[name].alias(name) for name in order], label.alias("label")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans_col, to_sort_struct)).label, ","
        )

    return findings.withColumn(
        "strict", F.filter("spans", lambda span: ~span.learned)
    ).select(
        "doc_id",
        *[
            F.expr(
                f"bigint(size(filter(strict, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ],
        F.sha2(format_spans("strict"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        F.expr("bigint(size(spans) - size(strict)) AS n_learned"),
    )


@frees_scratch
def document_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's probability of being high quality from its text and site, and whether to keep it."""
    documents = load_corpus_table(spark, source, "documents")
    labels = load_corpus_table(spark, source, "labels")
    return score_quality(documents, labels, site_address(documents))


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return group_near_duplicates(load_corpus_table(spark, source, "documents"))


def shard_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's shard and slot, plus a size and checksum for verifying written shards.

    Null text is treated as empty, so its checksum is 0. The `law` column records that shards are balanced by row
    count. Changing the shard count reassigns all rows, so `grown_shard` is always null.
    """
    text_bytes_sql = "binary(coalesce(text, ''))"
    documents = load_corpus_table(spark, source, "documents").selectExpr(
        "doc_id",
        f"octet_length({text_bytes_sql}) + 8L AS size",
        f"crc32({text_bytes_sql}) AS text_crc32",
    )
    return assign_shards(documents, SHARD_COUNT).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


@frees_scratch
def benchmark_contamination(spark: SparkSession, source: Source) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item, and report the position of the closest match."""
    documents = load_corpus_table(spark, source, "documents")
    return flag_contaminated(
        documents,
        find_benchmark_matches(
            documents, load_corpus_table(spark, source, "benchmark")
        ),
    )


@frees_scratch
def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how many words each document contributes to the mix so that every source is close to its target."""
    sizes = load_corpus_table(spark, source, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    return build_weighted_mix(sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def packed_sequences(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed rows of token ids, by default to a scratch folder, and return those rows."""
    documents = load_corpus_table(spark, source, "documents")
    version = Tables(spark, source).fingerprint("documents")
    return write_packed(
        documents,
        output_dir or create_scratch_folder(spark, "packed").path,
        version=version,
    )


@frees_scratch
def personal_data_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the email addresses, IP addresses, card numbers and phone numbers found in each document."""
    findings = personal_data.find_personal_data(
        load_corpus_table(spark, source, "documents")
    )
    return _build_span_report(
        findings, personal_data.KINDS, order=("kind", "start", "end")
    )


def secrets_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the passwords, tokens and keys found in each document."""
    findings = secret_scan.find_secrets(load_corpus_table(spark, source, "documents"))
    return _build_span_report(
        findings, secret_scan.KINDS, order=("start", "kind", "end")
    )


@frees_scratch
def embedding_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding the vector itself."""
    vectors = load_corpus_table(spark, source, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBOUR_COUNT
    )


@frees_scratch
def document_languages(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each document's language. A 20% `held_out` split is excluded from training to measure accuracy."""
    documents = load_corpus_table(spark, source, "documents")
    held_out = F.expr("crc32(binary(string(doc_id))) % 5 = 0")
    return identify_languages(
        documents, train_language_models(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        "cross_entropy",
        (F.col("language") != F.col("nearest")).alias("rejected"),
    )


def build_trie_report(turns: DataFrame) -> DataFrame:
    """Return the prefix trie nodes for `turns`, each with a digest of the conversations that end at that node."""
    trie = build_prefix_trie(turns)
    return trie.nodes.join(
        compute_id_list_digests(trie.ends, "node", "conv_id"), "node", "left"
    ).selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "coalesce(sha256, sha2('', 256)) AS ends_sha256",
    )


@frees_scratch
def conversation_trie(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct conversation prefix and the number of words that prefix caching saves in its subtree."""
    return build_trie_report(
        number_turns(load_corpus_table(spark, source, "conversations"))
    )


def benchmark_search(spark: SparkSession, source: Source) -> DataFrame:
    """Retrieve the top 50 documents by BM25 score for each benchmark item."""
    documents = load_corpus_table(spark, source, "documents")
    items = load_corpus_table(spark, source, "benchmark")
    return bm25_search(documents, items, SEARCH_DEPTH)


def document_token_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    counts = count_tokens(load_corpus_table(spark, source, "documents"))
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "n_chunks",
    )
