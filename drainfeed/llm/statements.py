"""Plain SQL, in DuckDB's dialect, for those columns of the queries that SQL can state. The tests compare the two."""

DOCUMENT_SIZES_SQL = (
    "SELECT doc_id, strlen(coalesce(text, '')) + 8 AS size FROM documents"
)

SHARD_SLOTS_SQL = """
SELECT CAST(place % 24 AS INTEGER) AS shard, place // 24 AS slot
FROM (SELECT row_number() OVER (ORDER BY doc_id) - 1 AS place FROM documents)
"""

# Sources reach their ceiling in the order of their size per weight. Supposing the first few to be at it
# never gives the others more words per weight than they really get, and for the right few just that.
SOURCE_TARGETS_SQL = r"""
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           CASE row_number() OVER (ORDER BY source NULLS LAST) % 3 WHEN 1 THEN 5 WHEN 2 THEN 2 ELSE 1 END AS weight
    FROM sizes GROUP BY source
), guesses AS (
    SELECT (2 * sum(source_size) OVER later - sum(source_size) OVER () / 2) / sum(weight) OVER later AS per_weight
    FROM sources WINDOW later AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(per_weight) FROM guesses)) AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source
"""

BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
), uses AS (
    SELECT id, is_item, term, count(*) AS tf
    FROM (SELECT id, is_item, unnest(regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM texts)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS documents, sum(tf) AS terms FROM uses WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, tf, 100 - 50 + (50 * sum(tf) OVER (PARTITION BY id) * documents) // terms AS m,
           floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w
    FROM uses, corpus WHERE NOT is_item
), scores AS (
    SELECT id AS item_id, doc_id, sum(w * ((1000000000 * p.tf) // (1000 * p.tf + 20 * m)))::BIGINT AS score
    FROM uses JOIN postings p USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
