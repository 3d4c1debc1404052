"""Detect personal data (PII) by bootstrapping context patterns from strict seed rules.

Strict regexes find the seeds. The words next to each seed or candidate identifier are context patterns, which
form a bipartite graph with the identifiers. Scores propagate iteratively over it: a pattern's reliability
comes from the identifiers it matches, and an identifier's score from its reliable patterns. For example,
"call me on" is learned from international numbers and then finds local ones, whose other contexts find more.

Unlabelled identifiers do not affect a pattern's reliability. Negative evidence comes from identifiers of another
kind, matches that fail validation (such as sixteen digits that fail the Luhn check), and occurrences of the
pattern's phrase with no adjacent identifier.

Only built-in Spark expressions are used. The texts are scanned twice and never shuffled. Materialized intermediate
data contains no text, only offsets and keyed hashes. A new random key is generated for each call.
"""

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.llm.frames import select_id_and_text, salted_join
from drainfeed.sources.folders import materialize

# The possessive quantifiers and start-of-match assertions do not change what matches. They keep matching time
# linear and prevent stack overflows on very long runs.
SEED_RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = tuple(SEED_RULES)

# Candidate identifiers: a loosely formatted or obfuscated email address, an IPv6 address, a mix of letters and
# digits, or seven or more digits.
_CANDIDATE_PATTERNS = (
    r"[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+",
    r"(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}+",
    r"(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{6,}+",
    r"[+(]{0,2}[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
)
CANDIDATE_PATTERN = rf"(?<![\p{{L}}\w.%+-])(?:{'|'.join(_CANDIDATE_PATTERNS)})"

# A text that does not match this cannot contain a seed or a candidate.
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at"

_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_TWO_WORDS_PATTERN = r"^(?:[^\p{L}\p{N}]*+[\p{L}\p{N}]++){0,2}+"

# Phrases are counted only if they share a hash bucket with a pattern. The bucket count bounds the broadcast size.
_PHRASE_HASH_BUCKETS = 1 << 22


def _passes_luhn(digits: Column) -> Column:
    weighted = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        ),
    )
    return (
        F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit.cast("int")) % 10
        == 0
    )


def _validate_match(kind: str | None, value: Column) -> Column:
    """Return true for a seed or candidate, false for a well-formed seed match that fails validation, else null."""
    digits = F.regexp_extract_all(value, F.lit("[0-9]"), 0)
    checks = {
        "ip": value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"),
        "card": F.when(F.size(digits).between(16, 19), _passes_luhn(digits)),
        "phone": F.when(F.size(digits).between(8, 15), True),
    }
    return checks.get(kind, F.when(value.isNotNull(), True))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _pieces(kind: str | None, pattern: str, key: Column) -> Column:
    """Split the text on `pattern` into one struct per match and its preceding gap, plus one for the trailing gap.

    No raw text is kept, only lengths and hashes keyed by `key`: of the match and the gap's first and last two words.
    """

    def hash_words(text: Column) -> Column:
        return F.transform(_words(text), lambda word: F.xxhash64(key, word))

    def build_piece(gap: Column, value: Column) -> Column:
        return F.struct(
            F.lit(kind).cast("string").alias("kind"),
            _validate_match(kind, value).alias("is_valid"),
            F.xxhash64(key, F.lower(value)).alias("instance"),
            F.length(value).alias("length"),
            F.length(gap).alias("gap"),
            hash_words(F.regexp_extract(gap, _TWO_WORDS_PATTERN, 0)).alias("gap_head"),
            hash_words(
                F.reverse(F.regexp_extract(F.reverse(gap), _TWO_WORDS_PATTERN, 0))
            ).alias("gap_tail"),
        )

    pieces = F.zip_with(
        F.split("text", pattern),
        F.regexp_extract_all("text", F.lit(pattern), 0),
        build_piece,
    )
    return F.when(F.col("text").rlike(pattern), pieces).otherwise(F.array())


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return seeds and candidates that overlap no seed, with `before` and `after` context. Only seeds have a `kind`."""
    rule_window = Window.partitionBy("text_id", "kind").orderBy("pos")
    matches = (
        scanned.select("text_id", F.posexplode("pieces"))
        .select("text_id", "pos", "col.*")
        .repartition("text_id")
        .select(
            "text_id",
            "kind",
            "is_valid",
            "instance",
            "length",
            F.sum(F.col("gap") + F.col("length")).over(rule_window).alias("end"),
            F.col("gap_tail").alias("before"),
            F.lead("gap_head").over(rule_window).alias("after"),
        )
        .filter("is_valid")
        .withColumn("start", F.col("end") - F.col("length"))
    )
    is_seed = F.col("kind").isNotNull()
    text_window = Window.partitionBy("text_id")
    seed_end = F.max(F.when(is_seed, F.col("end"))).over(text_window.orderBy("start"))
    seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    return (
        matches.withColumn(
            "touches", (seed_end > F.col("start")) | (seed_start < F.col("end"))
        )
        .filter("kind IS NOT NULL OR touches IS NOT TRUE")
        .select("text_id", "kind", "start", "end", "instance", "before", "after")
    )


def _build_pattern_graph(mentions: DataFrame) -> DataFrame:
    """Count `mentions` per identifier (`instance`) and context `pattern` (a `phrase` before or after it)."""
    contexts = """stack(3,
        'before', if(size(before) > 0, element_at(before, -1), NULL),
        'before', if(size(before) > 1, xxhash64(element_at(before, -2), element_at(before, -1)), NULL),
        'after', if(size(after) > 1, xxhash64(after[0], after[1]), NULL)) AS (side, phrase)"""
    return (
        mentions.selectExpr("instance", contexts)
        .filter("phrase IS NOT NULL")
        .groupBy(F.xxhash64("side", "phrase").alias("pattern"), "phrase", "instance")
        .agg(F.count("*").alias("mentions"))
    )


def _compute_pattern_weights(
    graph: DataFrame, texts: DataFrame, min_support: int, key: Column
) -> DataFrame:
    """Weight each `pattern` that meets `min_support` by the fraction of its phrase's occurrences next to an identifier.

    A common phrase such as "of the" therefore gets a negligible weight, regardless of what follows it.
    """
    patterns = graph.groupBy("pattern", "phrase").agg(
        F.count("*").alias("size"), F.sum("mentions").alias("mentions")
    )
    patterns = materialize(patterns.filter(F.col("size") >= min_support))
    bucket = F.pmod("phrase", F.lit(_PHRASE_HASH_BUCKETS))
    phrase_counts = (
        texts.select(_words("text").alias("words"))
        .selectExpr(
            "inline_outer(arrays_zip(words, slice(words, 2, size(words)))) AS (word, next)"
        )
        .withColumns(
            {
                "word": F.xxhash64(key, "word"),
                "next": F.when(F.isnotnull("next"), F.xxhash64(key, "next")),
            }
        )
        .selectExpr(
            "stack(2, word, if(next IS NULL, NULL, xxhash64(word, next))) AS phrase"
        )
        .join(
            F.broadcast(patterns.select(bucket.alias("slot")).distinct()),
            bucket == F.col("slot"),
            "left_semi",
        )
        .groupBy("phrase")
        .count()
    )
    return patterns.join(phrase_counts, "phrase").selectExpr(
        "pattern", "least(mentions / count, 1) AS weight"
    )


def _run_bootstrap_round(
    graph: DataFrame,
    weights: DataFrame,
    labels: DataFrame,
    min_support: int,
    min_reliability: float,
) -> DataFrame:
    """Return the most likely `kind` and its `score` for each `instance` matched by a reliable pattern.

    A pattern's reliability for a kind is its weight times that kind's fraction of its identifiers' scores in `labels`,
    with one added to the denominator for smoothing. A label with a null kind marks a match that failed validation.
    """
    reliable = (
        salted_join(graph, labels, "instance", spread_by="pattern")
        .groupBy("pattern", "kind")
        .agg(F.count("*").alias("support"), F.sum("score").alias("score"))
        .join(weights, "pattern")
        .withColumn(
            "reliability",
            F.expr(
                "round(weight * score / (1 + sum(score) OVER (PARTITION BY pattern)), 9)"
            ),
        )
        .filter(
            F.isnotnull("kind")
            & (F.col("support") >= min_support)
            & (F.col("reliability") >= min_reliability)
        )
    )
    return (
        salted_join(
            graph,
            materialize(reliable.select("pattern", "kind", "reliability")),
            "pattern",
            "instance",
        )
        .groupBy("instance", "kind")
        .agg(
            F.expr(
                "round(1 - exp(sum(ln(greatest(1 - reliability, 1e-9)))), 6) AS score"
            )
        )
        .groupBy("instance")
        .agg(F.expr("max(struct(score, kind)) AS best"))
        .select("instance", "best.kind", "best.score")
    )


def find_personal_data(
    documents: DataFrame,
    rounds: int = 3,
    min_support: int = 3,
    min_reliability: float = 0.4,
) -> DataFrame:
    """Find email addresses, IP addresses, card numbers and phone numbers in `documents` (`doc_id`, `text`).

    A pattern is used once it matches `min_support` distinct labelled identifiers of a kind and meets `min_reliability`.
    Bootstrapping runs for at most `rounds` iterations. Every occurrence of a discovered identifier is tagged.

    Returns one row per input row: `doc_id` and its `spans` in text order. Each span has `start` and exclusive `end`
    offsets in code points, a `kind`, a `learned` flag, and a `score`, which is 1 for seeds. Seeds of different kinds
    may overlap; learned spans never overlap another span.

    Null and empty texts have no spans, and long texts are not truncated. Ties between kinds resolve to the last in
    alphabetical order. Duplicate rows get identical spans and add no support. A null `doc_id` is preserved.
    Empty input produces empty output. Other columns are ignored.
    """
    texts = select_id_and_text(documents)
    key = F.lit(secrets.randbits(63))
    pieces = F.concat(
        *[
            _pieces(kind, rule, key)
            for kind, rule in [*SEED_RULES.items(), (None, CANDIDATE_PATTERN)]
        ]
    )
    pieces = F.when(F.col("text").rlike(_PREFILTER_PATTERN), pieces).alias("pieces")
    scanned = materialize(
        texts.select(F.monotonically_increasing_id().alias("text_id"), "doc_id", pieces)
    )
    mentions = materialize(_extract_mentions(scanned))
    graph = materialize(_build_pattern_graph(mentions))
    weights = materialize(_compute_pattern_weights(graph, texts, min_support, key))

    seeds = mentions.filter("kind IS NOT NULL").withColumns(
        {"learned": F.lit(False), "score": F.lit(1.0)}
    )
    negatives = (
        scanned.select(F.inline("pieces"))
        .filter("NOT is_valid")
        .selectExpr("instance", "NULL", "1D")
    )
    rule_labels = seeds.select("instance", "kind", "score").union(negatives)
    discovered, total_score = rule_labels.limit(0), 0
    for _ in range(rounds):
        labels = (
            rule_labels.unionByName(discovered)
            .groupBy("instance", "kind")
            .agg(F.max("score").alias("score"))
        )
        predictions = _run_bootstrap_round(
            graph, weights, labels, min_support, min_reliability
        )
        discovered = materialize(
            predictions.join(
                rule_labels.select("instance").distinct(), "instance", "left_anti"
            )
        )
        previous_score = total_score
        total_score = discovered.selectExpr(
            "round(coalesce(sum(score), 0), 3)"
        ).first()[0]
        if total_score == previous_score:
            break

    candidates = mentions.filter("kind IS NULL").select(
        "text_id", "start", "end", "instance"
    )
    learned = salted_join(
        candidates, discovered, "instance", spread_by="text_id"
    ).withColumn("learned", F.lit(True))
    span = F.struct("start", "end", "kind", "learned", "score").alias("span")
    spans = seeds.select("text_id", span).unionByName(learned.select("text_id", span))
    text_spans = spans.groupBy("text_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return scanned.join(text_spans, "text_id", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )
