"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts and derives the continuation counts, discounts and
context totals. Each text is assigned the language with the lowest cross-entropy per character, unless that
score is an outlier for the language.

The models are never pruned and grow with the corpus. Their most frequent entries are sent to every task as sorted
arrays of hashes. N-grams that need other entries are scored by joining to the stored models, with the same result.

An n-gram is packed into a 64-bit integer at 16 bits per symbol, with the last symbol in the lowest bits. No symbol
is zero, so the integer also encodes the n-gram's length, and shifts and masks extract its context and suffixes.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainfeed.llm.batches import Texts, lower_code, map_batches, splitmix64
from drainfeed.llm.frames import select_id_and_text, salted_join, task_count
from drainfeed.operators.keyed import union_all
from drainfeed.sources.folders import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4
MAX_LANGUAGES = 1000

_SYMBOL_BITS = 16
_WORD_SEPARATOR = ord(" ")

# Surprisal (negative log-likelihood, NLL) is summed in fixed point, so totals do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24

# Approximate maximum number of stored model entries that a task fetches at a time.
_ENTRIES_PER_BATCH = 1 << 21

# Number of folds, one of which is held out for calibration, and the held-out texts a language needs for a threshold.
_CALIBRATION_FOLDS = 10
_LEAST_CALIBRATION_TEXTS = 20

# Cross-entropy is noisy for short texts, so it may exceed the threshold by this many nats divided by sqrt(length).
_OUTLIER_TOLERANCE = 4.0

# Adjacent characters are not independent, so calibration picks one of these factors to scale down log-likelihoods.
_INVERSE_TEMPERATURES = tuple(0.5**step for step in range(12))


class HashTable:
    """Lookup table for 64-bit keys, stored as parallel arrays of hashes and values sorted by hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = splitmix64(keys)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.values = values[order].astype(np.float32)

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharNgramModel(NamedTuple):
    """Discounted n-gram probabilities (`shares`) and per-context backoff weights of the lower-order model (`rests`)."""

    shares: HashTable
    rests: HashTable


class FittedModels(NamedTuple):
    """In-memory `models` by language. If they hold only the most frequent entries, `stored` contains all entries."""

    models: dict[str, CharNgramModel]
    stored: DataFrame | None


class CalibratedLanguageModels(NamedTuple):
    """Fitted models (`estimate`), per-language rejection thresholds (`limits`) and inverse temperature (`sharpness`)."""

    estimate: FittedModels
    limits: dict[str, float]
    sharpness: float


def _build_models(entries: pa.Table, languages: list[str]) -> list[CharNgramModel]:
    """Build one model per language from `entries` (`lang`, `is_rest`, `key`, `value`)."""
    is_backoff, keys, values = (
        entries[name].to_numpy() for name in ("is_rest", "key", "value")
    )
    table_ids = (
        2 * pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy()
        + is_backoff
    )
    tables = [
        HashTable(keys[table_ids == i], values[table_ids == i])
        for i in range(2 * len(languages))
    ]
    return list(map(CharNgramModel, tables[::2], tables[1::2]))


def _ngram_contexts(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams.view(np.uint64) >> np.uint64(_SYMBOL_BITS)).view(np.int64)


def _suffix_mask(length: int) -> int:
    return -1 if length == NGRAM_ORDER else (1 << _SYMBOL_BITS * length) - 1


def _char_to_symbol(character: str) -> int:
    return (
        lower_code(character)
        if unicodedata.category(character)[0] in "LM"
        else _WORD_SEPARATOR
    )


def _encode_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased letters and marks as UTF-16 symbols (two per surrogate pair), and each text's start offset."""
    codes = texts.mapped(_char_to_symbol, np.uint32)
    if len(non_bmp_indices := np.flatnonzero(codes >= 1 << _SYMBOL_BITS)):
        codes = np.frombuffer(
            codes.tobytes().decode("utf-32-le").encode("utf-16-le"), np.uint16
        )
    return codes.astype(np.uint16), texts.starts + np.searchsorted(
        non_bmp_indices, texts.starts
    )


def extract_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and each word end, and the offsets that delimit each text's n-grams."""
    symbols, starts = _encode_symbols(texts)
    in_word = symbols != _WORD_SEPARATOR
    positions = np.flatnonzero(in_word | np.roll(in_word, 1))
    windows = np.ndarray(
        len(symbols) - NGRAM_ORDER + 1, ">i8", symbols.astype(">u2"), strides=2
    )
    return windows[positions - NGRAM_ORDER + 1].astype(np.int64), np.append(
        np.searchsorted(positions, starts), len(positions)
    )


def compute_ngram_probabilities(
    models: list[CharNgramModel], ngrams: np.ndarray
) -> list[np.ndarray]:
    """Return the probability of each n-gram's last symbol given its context, under each model."""
    probs_by_model = [
        np.full(len(ngrams), 0.5**_SYMBOL_BITS, np.float32) for _ in models
    ]
    for length in range(1, NGRAM_ORDER + 1):
        suffixes, suffix_indices = np.unique(
            ngrams & _suffix_mask(length), return_inverse=True
        )
        suffix_hashes = splitmix64(suffixes)
        context_hashes = splitmix64(_ngram_contexts(suffixes))
        for probs, model in zip(probs_by_model, models):
            probs *= model.rests.get(context_hashes, 1)[suffix_indices]
            probs += model.shares.get(suffix_hashes, 0)[suffix_indices]
    return probs_by_model


def _to_fixed_point_nll(probs: np.ndarray) -> np.ndarray:
    nats = -np.log(np.maximum(probs, np.finfo(np.float32).tiny), dtype=float)
    return np.rint(nats * _FIXED_POINT_SCALE).astype(np.int64)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _score_texts(
    models: list[CharNgramModel], all_in_memory: bool, texts: Texts
) -> list:
    """Return each text's symbol count, fixed-point NLL per model, and unscored n-grams with their counts."""
    ngrams, bounds = extract_ngrams(texts)
    dict_array = pa.array(ngrams).dictionary_encode()
    lengths = np.diff(bounds)
    unique_ngrams = dict_array.dictionary.to_numpy()
    ngram_indices = dict_array.indices.to_numpy().astype(np.intp)
    in_memory = all_in_memory or np.any(
        [model.shares.get(splitmix64(unique_ngrams), 0) > 0 for model in models], axis=0
    )
    nll = np.zeros((len(lengths), len(models)), np.int64)
    non_empty = np.flatnonzero(lengths)
    for i, probs in enumerate(compute_ngram_probabilities(models, unique_ngrams)):
        nll[non_empty, i] = np.add.reduceat(
            (_to_fixed_point_nll(probs) * in_memory).take(ngram_indices),
            bounds[non_empty],
        )
    unscored_positions = (
        np.zeros(0, np.intp)
        if all_in_memory
        else np.flatnonzero(~in_memory[ngram_indices])
    )
    text_indices = np.searchsorted(bounds, unscored_positions, "right") - 1
    pairs, counts = np.unique(
        text_indices << 32 | ngram_indices[unscored_positions], return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(bounds)))
    unscored_cols = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (unique_ngrams[pairs & 0xFFFFFFFF], counts)
    ]
    return [lengths, _to_list_array(nll), *unscored_cols]


def _score_ngrams_from_stored_entries(
    ngrams: DataFrame, fitted: FittedModels
) -> DataFrame:
    """Compute the fixed-point NLL (`ticks`) of each distinct `ngram` per language.

    N-grams are hashed into buckets, and each bucket fetches only the stored entries that it needs.
    """
    ngrams = materialize(ngrams.select("ngram").distinct())
    languages = list(fitted.models)
    max_entries = ngrams.count() * 4 * NGRAM_ORDER * len(languages)
    num_buckets = max(max_entries // _ENTRIES_PER_BATCH, task_count(ngrams))
    ngrams = ngrams.withColumn("lot", F.pmod(F.xxhash64("ngram"), F.lit(num_buckets)))
    suffixes = [
        F.col("ngram").bitwiseAND(_suffix_mask(length))
        for length in range(1, NGRAM_ORDER + 1)
    ]
    keys = F.array(
        *suffixes, *[F.shiftrightunsigned(suffix, _SYMBOL_BITS) for suffix in suffixes]
    )
    lookup_keys = materialize(
        ngrams.select("lot", F.explode(keys).alias("key")).distinct()
    )
    bucket_entries = salted_join(lookup_keys, fitted.stored, "key", spread_by="lot")

    def score_bucket(bucket: pa.Table, entries: pa.Table) -> pa.Table:
        probs = compute_ngram_probabilities(
            _build_models(entries, languages), bucket["ngram"].to_numpy()
        )
        return pa.table(
            {
                "ngram": bucket["ngram"],
                "ticks": _to_list_array(_to_fixed_point_nll(np.column_stack(probs))),
            }
        )

    return (
        ngrams.groupBy("lot")
        .cogroup(bucket_entries.groupBy("lot"))
        .applyInArrow(score_bucket, "ngram long, ticks array<long>")
    )


def compute_surprisals(
    rows: DataFrame, fitted: FittedModels, passthrough_col: str
) -> DataFrame:
    """Score each `text` in `rows` under every language model in `fitted`, which must contain at least one.

    Returns `passthrough_col`, a `has_letter` flag, the text's `length` in symbols, its surprisal in nats per
    language (`surprises`), and the minimum surprisal (`least`).
    """
    models = list(fitted.models.values())
    all_in_memory = fitted.stored is None

    def score_batch(batch: pa.RecordBatch) -> list:
        texts = Texts.of(batch)
        has_letter = [any(map(str.isalpha, text)) for text in texts.strings]
        return [
            batch[passthrough_col],
            has_letter,
            *_score_texts(models, all_in_memory, texts),
        ]

    score_schema = "has_letter boolean, length long, ticks array<long>, open array<long>, uses array<long>"
    scored = map_batches(
        rows.select(passthrough_col, "text"),
        score_batch,
        f"{passthrough_col} {dict(rows.dtypes)[passthrough_col]}, {score_schema}",
    )
    if not all_in_memory:
        scored = materialize(
            scored.withColumn("text_id", F.monotonically_increasing_id())
        )
        unscored = scored.selectExpr(
            "text_id", "inline(arrays_zip(open, uses)) AS (ngram, uses)"
        )
        ngram_scores = salted_join(
            unscored,
            _score_ngrams_from_stored_entries(unscored, fitted),
            "ngram",
            spread_by="text_id",
        )
        nll_sums = F.array(
            *[F.sum(F.col("ticks")[i] * F.col("uses")) for i in range(len(models))]
        )
        scored = scored.join(
            ngram_scores.groupBy("text_id").agg(nll_sums.alias("more")),
            "text_id",
            "left",
        )
        scored = scored.withColumn(
            "ticks", F.expr("coalesce(zip_with(ticks, more, (a, b) -> a + b), ticks)")
        )
    surprisals = F.transform("ticks", lambda nll: nll / _FIXED_POINT_SCALE).alias(
        "surprises"
    )
    return scored.select(
        passthrough_col, "has_letter", "length", surprisals
    ).withColumn("least", F.array_min("surprises"))


def _log_posterior(surprisal: Column, inverse_temperature: float) -> Column:
    """Return the log posterior of the language with this `surprisal`, normalized over all trained languages."""

    def to_logit(nll: Column) -> Column:
        return inverse_temperature * (F.col("least") - nll)

    normalizer = F.aggregate(
        "surprises", F.lit(0.0), lambda acc, x: acc + F.exp(to_logit(x))
    )
    return to_logit(surprisal) - F.log(normalizer)


def _outlier_score(surprisal: Column) -> Column:
    return F.try_divide(surprisal - _OUTLIER_TOLERANCE * F.sqrt("length"), "length")


def _count_batch_ngrams(rows: pa.RecordBatch) -> list:
    ngrams, bounds = extract_ngrams(Texts.of(rows))
    groups = {}
    for key, text_ngrams in zip(
        zip(rows["lang"].to_pylist(), rows["held_back"].to_pylist()),
        np.split(ngrams, bounds[1:-1]),
    ):
        groups.setdefault(key, []).append(text_ngrams)
    unique_ngrams, counts = zip(
        *(
            np.unique(np.concatenate(parts), return_counts=True)
            for parts in groups.values()
        )
    )
    group_indices = np.repeat(np.arange(len(groups)), list(map(len, unique_ngrams)))
    return [
        *[pa.array(keys).take(group_indices) for keys in zip(*groups)],
        np.concatenate(unique_ngrams),
        np.concatenate(counts),
    ]


def _compute_kneser_ney_entries(counts: DataFrame) -> DataFrame:
    """Compute Kneser-Ney model entries from the highest-order n-gram `counts` (`lang`, `ngram`, `uses`).

    Lower orders use continuation counts: the number of distinct preceding symbols. An entry's `key` and `value`
    are an n-gram and its discounted probability or, if `is_rest` is true, a context and its backoff weight.
    """
    counts_by_order = [
        counts.selectExpr(
            "lang", f"{NGRAM_ORDER} AS length", "ngram", "uses", "uses AS count"
        )
    ]
    for length in range(NGRAM_ORDER - 1, 0, -1):
        lower_order = counts_by_order[-1].groupBy(
            "lang", F.expr(f"ngram & {_suffix_mask(length)}L AS ngram")
        )
        lower_order = lower_order.agg(
            F.expr("sum(uses) AS uses"), F.expr("count(*) AS count")
        )
        counts_by_order.append(lower_order.withColumn("length", F.lit(length)))
    ngrams = materialize(union_all(counts_by_order)).withColumn(
        "context", F.shiftrightunsigned("ngram", _SYMBOL_BITS)
    )
    discount = F.expr(
        "(count_if(count = 1) + 1) / (count_if(count = 1) + 2 * count_if(count = 2) + 2) AS discount"
    )
    # There are at most `MAX_LANGUAGES` * `NGRAM_ORDER` discounts, and a context has at most one row per symbol.
    ngrams = ngrams.join(
        F.broadcast(ngrams.groupBy("lang", "length").agg(discount)), ["lang", "length"]
    )
    discounted_prob = (
        "(count - discount) / sum(count) OVER (PARTITION BY lang, context) AS value"
    )
    backoff_weights = ngrams.groupBy(
        "lang", F.expr("true AS is_rest"), F.expr("context AS key")
    ).agg(
        F.expr("max(discount) * count(*) / sum(count) AS value"),
        F.expr("sum(uses) AS uses"),
    )
    return ngrams.selectExpr(
        "lang", "false AS is_rest", "ngram AS key", discounted_prob, "uses"
    ).unionByName(backoff_weights)


def estimate_models(counts: DataFrame, held_entries: int) -> FittedModels:
    """Fit models to `counts`, keeping in memory at most `held_entries` of the most frequent entries across languages.

    An n-gram's suffixes and their contexts are at least as frequent as the n-gram itself. If it is in memory for
    any language, then so is every entry that any language needs to score it.
    """
    # Frequencies are binned on a log scale with four bins per doubling, so there are at most 256 bins.
    frequency_bin = "int(4 * log2(sum(uses) OVER (PARTITION BY is_rest, key))) AS grade"
    entries = materialize(
        _compute_kneser_ney_entries(counts).selectExpr(
            "lang", "is_rest", "key", "float(value) AS value", frequency_bin
        )
    )
    bin_sizes = entries.groupBy("lang", "grade").count().toPandas()
    cumulative_sizes = (
        bin_sizes.groupby("grade")["count"].sum().sort_index(ascending=False).cumsum()
    )
    top_bins = cumulative_sizes.index[cumulative_sizes <= held_entries].tolist()
    languages = sorted(set(bin_sizes["lang"]))
    models = _build_models(
        entries.where(F.col("grade").isin(top_bins)).drop("grade").toArrow(), languages
    )
    return FittedModels(
        dict(zip(languages, models)),
        None if len(top_bins) == len(cumulative_sizes) else entries.drop("grade"),
    )


def _quantile(nats: Column, probability: float) -> Column:
    """Return the exact quantile after rounding up to hundredths, which limits its state to a few thousand values."""
    return F.percentile(F.ceil(nats * 100) / 100, probability)


def _calibrate(
    fitted: FittedModels, holdout: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return thresholds that give `false_rejection_rate` on unseen texts, and the lowest-loss inverse temperature."""
    if not (languages := list(fitted.models)):
        return {}, _INVERSE_TEMPERATURES[0]
    scored = compute_surprisals(
        holdout.where(F.col("lang").isin(languages)), fitted, "lang"
    ).where("length > 0")
    label_nll = F.element_at(
        "surprises", F.array_position(F.lit(languages), F.col("lang")).cast("int")
    )
    # Floor the threshold at a typical cross-entropy, or it would reject long texts, which get little tolerance.
    threshold = F.greatest(
        _quantile(_outlier_score(label_nll), 1 - false_rejection_rate),
        _quantile(label_nll / F.col("length"), 0.75),
    )
    # Clip the per-text loss because some labels are wrong.
    summary = (
        scored.groupBy("lang")
        .agg(
            F.count("*").alias("texts"),
            threshold.alias("limit"),
            F.array(
                *[
                    F.sum(F.least(-_log_posterior(label_nll, inv_temp), F.lit(10.0)))
                    for inv_temp in _INVERSE_TEMPERATURES
                ]
            ).alias("losses"),
        )
        .collect()
    )
    thresholds = {
        row.lang: row.limit for row in summary if row.texts >= _LEAST_CALIBRATION_TEXTS
    }
    return (
        thresholds,
        _INVERSE_TEMPERATURES[
            np.argmin(np.sum([row.losses for row in summary], axis=0).round(6))
        ],
    )


def train_language_models(
    labelled: DataFrame,
    held_entries: int = 4_000_000,
    false_rejection_rate: float = 0.005,
) -> CalibratedLanguageModels:
    """Train on every row of `labelled` (`text`, `lang`) that has a language and at least one letter.

    Rows are neither sampled nor deduplicated, and no n-gram is pruned. `held_entries` limits the entries collected
    and sent to the tasks, at 12 bytes each, and does not affect results. Rejection thresholds and the inverse
    temperature are calibrated on a 10% holdout, scored by models trained on the other 90%. Raises `ValueError` if
    there are more than `MAX_LANGUAGES` languages.
    """
    texts = labelled.selectExpr("string(text) AS text", "string(lang) AS lang").where(
        "lang IS NOT NULL"
    )
    texts = texts.withColumn(
        "held_back", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    counts = materialize(
        map_batches(
            texts,
            _count_batch_ngrams,
            "lang string, held_back boolean, ngram long, uses long",
        )
        .groupBy("lang", "ngram")
        .agg(
            F.expr("sum(if(held_back, 0, uses)) AS trial_uses"),
            F.expr("sum(uses) AS uses"),
        )
    )
    language_count = counts.select("lang").distinct().count()
    if language_count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {language_count} values; at most {MAX_LANGUAGES} can be learnt"
        )
    calibration_models = estimate_models(
        counts.selectExpr("lang", "ngram", "trial_uses AS uses").where("uses > 0"),
        held_entries,
    )
    thresholds, inverse_temperature = _calibrate(
        calibration_models, texts.where("held_back"), false_rejection_rate
    )
    return CalibratedLanguageModels(
        estimate_models(counts, held_entries), thresholds, inverse_temperature
    )


def identify_languages(
    documents: DataFrame, trained: CalibratedLanguageModels
) -> DataFrame:
    """Identify the language of `documents` (`doc_id`, `text`) from their text alone.

    Returns one row per input row: `doc_id`, the `nearest` language, its `cross_entropy` in nats per symbol, its
    posterior probability over the trained languages as `score`, and `language`, which is "und" if the text is an
    outlier even for the nearest language. A language with too few calibration texts is never rejected.

    Texts that are null or contain no letters, and all texts if no models were trained, get "und" with score 0 and
    null cross-entropy. Long texts are not truncated. Ties go to the first language in code point order. Duplicate rows
    get identical results, and a null `doc_id` is preserved. Empty input returns no rows. Other columns are ignored.
    """
    texts = select_id_and_text(documents)
    languages = list(trained.estimate.models)
    defaults = {
        "language": UNDETERMINED,
        "nearest": UNDETERMINED,
        "score": 0.0,
        "cross_entropy": F.expr("double(NULL)"),
    }
    if not languages:
        return texts.select(
            "doc_id", *[F.lit(value).alias(name) for name, value in defaults.items()]
        )

    min_surprisal = F.col("least")
    best_position = F.array_position("surprises", min_surprisal).cast("int")
    nearest = F.element_at(F.lit(languages), best_position)
    threshold = F.element_at(
        F.lit([trained.limits.get(lang, np.inf) for lang in languages]), best_position
    )
    predictions = {
        "language": F.when(
            _outlier_score(min_surprisal) <= threshold, nearest
        ).otherwise(UNDETERMINED),
        "nearest": nearest,
        "score": F.exp(_log_posterior(min_surprisal, trained.sharpness)),
        "cross_entropy": F.try_divide(min_surprisal, "length"),
    }
    output_cols = [
        F.when(F.col("has_letter"), predictions[name])
        .otherwise(defaults[name])
        .alias(name)
        for name in predictions
    ]
    return compute_surprisals(texts, trained.estimate, "doc_id").select(
        "doc_id", *output_cols
    )
