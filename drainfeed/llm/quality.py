"""Document quality classifier with host and path priors estimated by hierarchical empirical Bayes.

A logistic regression scores each text from its surface features. The scores are aggregated by host and by path
into a posterior rate of high-quality documents. Paths shrink toward their host and hosts toward the corpus, with
the shrinkage strength estimated from the data. That rate is then combined with the text score as its prior.

The texts are scanned once and never shuffled.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.llm.batches import (
    Texts,
    map_batches,
    hash_ngrams,
    hash_spans,
    find_token_spans,
)
from drainfeed.llm.frames import collect_bounded_sample, select_id_and_text, salted_join
from drainfeed.sources.folders import materialize

_BLANK, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)

# All features are in [0, 1]. The first four are fractions of the character count, the next three of the word count.
FEATURES = (
    "upper_case",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "stutters",
    "repeated_phrases",
    "word_length",
    "text_length",
)

# The model is piecewise linear in each feature, with breakpoints at these values.
KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.15, 0.25, 0.4, 0.6, 1])

# Prior strength bounds, as document pseudo-counts. The lower bound stops small sites from dominating their own prior.
PRIOR_STRENGTH_RANGE = (5.0, 1e6)

_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)(?:/([^/?#]*)/)?"


class Classifier(NamedTuple):
    """Logistic model of document quality, with `slopes` per feature and knot interval, and the training `base_rate`."""

    intercept: float
    slopes: np.ndarray
    base_rate: float

    def log_odds(self) -> Column:
        def build_feature_term(name: str, slopes: list[float]) -> Column:
            intervals = zip(slopes, KNOTS.tolist(), np.diff(KNOTS).tolist())
            terms = (
                f"{coef}D * least(greatest(({name} - {knot}D) / {width}D, 0D), 1D)"
                for coef, knot, width in intervals
            )
            return F.expr(" + ".join(terms))

        return sum(
            map(build_feature_term, FEATURES, self.slopes.tolist()),
            F.lit(self.intercept),
        )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _BLANK
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    return (
        _PUNCTUATION
        if category[0] == "P" and character not in "#%&*/@\\_{}[]"
        else _SYMBOL
    )


def extract_text_features(texts: Texts) -> list[np.ndarray]:
    """Compute `FEATURES` for each text, returning one array per feature."""
    classes = texts.mapped(_character_class, np.uint8)
    char_count = np.maximum(texts.lengths, 1)
    char_ratios = [
        texts.totals(texts.owners(np.flatnonzero(classes == char_class))) / char_count
        for char_class in (_UPPER, _DIGIT, _PUNCTUATION, _SYMBOL)
    ]
    starts, ends = find_token_spans((classes >= _LOWER) & (classes <= _DIGIT))
    word_hashes = hash_spans(texts.codes, starts, ends)
    doc_indices = texts.owners(starts)
    word_count = np.maximum(texts.totals(doc_indices), 1)
    is_repeated_word = (word_hashes[1:] == word_hashes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    trigram_starts, trigram_hashes = hash_ngrams(word_hashes, doc_indices, 3)
    trigram_keys = np.sort(
        (doc_indices[trigram_starts] << 40) | (trigram_hashes & ((1 << 40) - 1))
    )
    duplicate_keys = trigram_keys[1:][trigram_keys[1:] == trigram_keys[:-1]]
    return [
        *char_ratios,
        texts.totals(doc_indices, ends - starts <= 3) / word_count,
        texts.totals(doc_indices[1:], is_repeated_word) / word_count,
        texts.totals(duplicate_keys >> 40) / word_count,
        np.minimum(texts.totals(doc_indices, ends - starts) / word_count / 30, 1),
        np.minimum(np.log10(word_count) / 6, 1),
    ]


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, penalty: float = 0.3
) -> Classifier:
    """Fit an L2-regularized logistic regression by Newton's method. `features` has one row per entry in `labels`."""
    basis = np.clip((features[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    design = np.column_stack(
        [
            np.ones(len(labels)),
            basis.reshape(len(labels), len(FEATURES) * (len(KNOTS) - 1)),
        ]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (
            design.T * (probabilities * (1 - probabilities))
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - penalty * weights
        )
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    return Classifier(
        float(weights[0]), weights[1:].reshape(len(FEATURES), -1), base_rate
    )


def _featurize_documents(documents: DataFrame, url: Column) -> DataFrame:
    """Return each document's `doc_id`, hashed `host`, hashed `path` within that host, and `FEATURES`."""
    host, directory = (
        F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), _URL_PATTERN, group)
        for group in (1, 2)
    )
    keyed = select_id_and_text(
        documents,
        F.xxhash64(host).alias("host"),
        F.xxhash64(host, directory).alias("path"),
    )

    def featurize_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["host"],
            batch["path"],
            *extract_text_features(Texts.of(batch)),
        ]

    schema = ", ".join(
        [
            "doc_id long",
            "host long",
            "path long",
            *[f"{name} float" for name in FEATURES],
        ]
    )
    return map_batches(keyed, featurize_batch, schema)


def _aggregate_to_parents(child_stats: DataFrame, *keys: str) -> DataFrame:
    """Roll up `child_stats` by `keys`, including the statistics that `_estimate_prior_strength` needs."""
    return child_stats.groupBy(*keys).agg(
        F.expr("sum(documents) AS documents"),
        F.expr("sum(good) AS good"),
        F.expr("sum(squares) AS squares"),
        F.expr("count(*) AS children"),
        F.expr("sum(good * good / documents) AS child_squares"),
        F.expr("sum(documents * documents) AS child_sizes"),
    )


def _estimate_prior_strength(parent_stats: DataFrame) -> float:
    """Estimate the parent prior's pseudo-count as the ratio of within-child to between-child variance.

    Both variances are method-of-moments estimates from a one-way ANOVA. If the data cannot separate them,
    return the maximum strength, which shrinks children to their parent.
    """
    ms_within, ss_between, dof, weight = parent_stats.selectExpr(
        "try_divide(sum(squares - child_squares), sum(documents - children))",
        "sum(child_squares - good * good / documents)",
        "sum(children - 1)",
        "sum(documents - child_sizes / documents)",
    ).first()
    if ms_within is None or not dof or ss_between - dof * ms_within < 1e-9:
        return PRIOR_STRENGTH_RANGE[1]
    return float(
        np.clip(
            ms_within * weight / (ss_between - dof * ms_within), *PRIOR_STRENGTH_RANGE
        )
    )


def _shrink_to_prior(level: str, prior: Column, strength: float) -> Column:
    """Return the leave-one-out posterior quality rate at `level`, so a document is excluded from its own prior."""
    return (F.expr(f"{level}_good - text_score") + prior * strength) / (
        F.col(f"{level}_documents") - 1 + strength
    )


def _logit(probability: Column) -> Column:
    probability = F.least(F.greatest(probability, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(probability / (1 - probability))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    url: Column,
    threshold: float = 0.5,
    max_labels: int = 50_000,
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality` 0 or 1) and score every row of `documents` (`doc_id`, `text`).

    `url` is a document's URL or bare hostname; its path is the URL's top-level directory. The text model is fitted
    on at most `max_labels` labelled documents. Site statistics cover all documents.

    Returns one row per input row: `doc_id`, the text-only `text_score`, the priors `host_quality` and
    `path_quality`, the posterior `quality_score`, and `keep`, which is true if that score is at least `threshold`.

    Null texts are scored as empty, and long texts are not truncated. Documents without a URL are grouped as one site.
    Duplicate rows each count and get identical results; labels are deduplicated. Labels with a null `quality` or
    `doc_id` are ignored, and with no labels every score is 0.5. Empty input produces empty output. Other columns are
    ignored.
    """
    featurized = materialize(_featurize_documents(documents, url))
    targets = (
        labels.filter("quality IS NOT NULL")
        .selectExpr("doc_id", "double(int(quality) > 0) AS good")
        .distinct()
    )
    sample = collect_bounded_sample(
        featurized.join(targets, "doc_id"), max_labels, "doc_id", "good", *FEATURES
    )
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    classifier = fit_classifier(features, sample["good"].to_numpy())

    scored = materialize(
        featurized.select(
            "doc_id", "host", "path", classifier.log_odds().alias("log_odds")
        )
    )
    scored = scored.withColumn("text_score", _sigmoid(F.col("log_odds")))
    stats = scored.selectExpr(
        "host",
        "path",
        "1D AS documents",
        "text_score AS good",
        "pow(text_score, 2) AS squares",
    )
    paths = materialize(_aggregate_to_parents(stats, "host", "path"))
    hosts = _aggregate_to_parents(paths, "host")
    corpus = _aggregate_to_parents(hosts)
    corpus_quality = corpus.selectExpr("coalesce(good / documents, 0.5D)").first()[0]

    site_stats = salted_join(
        paths.selectExpr(
            "host", "path", "documents AS path_documents", "good AS path_good"
        ),
        hosts.selectExpr("host", "documents AS host_documents", "good AS host_good"),
        "host",
        spread_by="path",
    )
    log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(classifier.base_rate))
    score_columns = ("text_score", "host_quality", "path_quality", "quality_score")
    return (
        salted_join(scored.drop("host"), site_stats, "path", spread_by="doc_id")
        .withColumn(
            "host_quality",
            _shrink_to_prior(
                "host", F.lit(corpus_quality), _estimate_prior_strength(corpus)
            ),
        )
        .withColumn(
            "path_quality",
            _shrink_to_prior(
                "path", F.col("host_quality"), _estimate_prior_strength(hosts)
            ),
        )
        .withColumn(
            "quality_score",
            _sigmoid(log_likelihood_ratio + _logit(F.col("path_quality"))),
        )
        .select("doc_id", *[F.round(name, 6).alias(name) for name in score_columns])
        .withColumn("keep", F.col("quality_score") >= threshold)
    )
