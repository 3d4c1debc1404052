"""Benchmark decontamination: generate candidates from rare n-grams, then verify them with Smith-Waterman alignment.

The corpus is scanned twice and never shuffled: once to count the benchmark's words and estimate the rarity of its
n-grams, and once to extract the passages around rare n-grams (seeds). Only those passages are joined to the items.

Rarity is estimated from word counts rather than from the frequency of the n-gram itself. Otherwise an item that has
leaked into many documents would look common and be missed.

Both contiguous n-grams and skip-grams that omit one word are extracted from items and texts, so a copy is still
a candidate if up to every third word has been substituted, deleted or inserted.
"""

import math
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.llm.batches import (
    Texts,
    lower_code,
    map_batches,
    hash_ngrams,
    hash_spans,
    find_token_spans,
)
from drainfeed.llm.frames import select_id_and_text, null_safe_join, salted_join
from drainfeed.sources.folders import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Minimum number of n-grams used as seeds per item, regardless of how common they are.
_MIN_SEEDS = 4

# Smoothing term added to the total word count, so that words do not look common just because the corpus is small.
_UNSEEN_WORDS = 100_000

# Scripts written without spaces are aligned character by character. They fall into two groups: letter-based scripts
# such as Thai, Lao, Khmer and Burmese, and scripts in which a character represents a syllable or a word.
_UNSEGMENTED_LETTERS = (
    r"\p{Line_Break=Complex_Context}\p{Balinese}\p{Javanese}\p{Buginese}\p{Batak}"
)
_UNSEGMENTED_SYLLABLES = r"\p{Ideographic}\p{Script_Extensions=Hiragana}\p{Script_Extensions=Katakana}\p{Bopomofo}\p{Yi}"
_UNSPACED_LETTER = f"[{_UNSEGMENTED_LETTERS}]"
_UNSPACED = f"[{_UNSEGMENTED_LETTERS}{_UNSEGMENTED_SYLLABLES}]"

# Number of letters in an unsegmented script that count as one word in word-count thresholds.
_LETTERS_PER_WORD = 4

_STANDALONE_FLAG = 1 << 31


class BloomFilter:
    """Approximate set of hashes with false positives but no false negatives. Uses at most 16 MB for any input size."""

    PROBES, BITS_PER_VALUE, MAX_BITS = 6, 64, 1 << 27

    def __init__(self, hashes: DataFrame):
        self._mask = (
            min(
                1 << (hashes.count() * self.BITS_PER_VALUE + 64).bit_length(),
                self.MAX_BITS,
            )
            - 1
        )
        bitset_words = (
            hashes.toDF("hash")
            .selectExpr("hash", f"explode(sequence(0, {self.PROBES - 1})) AS probe")
            .selectExpr(
                f"((hash & {self._mask}) + probe * (shiftright(hash, 32) | 1)) & {self._mask} AS bit"
            )
            .groupBy(F.expr("shiftright(bit, 6) AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
            .toArrow()
        )
        self._words = np.zeros((self._mask >> 6) + 1, np.int64)
        self._words[bitset_words["word"].to_numpy()] = bitset_words["bits"].to_numpy()

    def admitted(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that may be in the set."""
        indices = np.arange(len(hashes))
        for probe in range(self.PROBES):
            bit = (hashes + probe * ((hashes >> 32) | 1)) & self._mask
            hit_indices = np.flatnonzero(self._words[bit >> 6] >> (bit & 63) & 1)
            indices = indices[hit_indices]
            hashes = hashes[hit_indices]
        return indices


class TokenizedTexts(NamedTuple):
    """Lowercased word tokens for a batch of texts, without punctuation. Text i spans `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _encode_word_char(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    return lower_code(character) | (
        _STANDALONE_FLAG if regex.match(_UNSPACED, character) else 0
    )


def split_words(texts: Texts) -> TokenizedTexts:
    codes = texts.mapped(_encode_word_char, np.uint32)
    is_standalone = codes >= _STANDALONE_FLAG
    starts, ends = find_token_spans((codes > 0) & ~is_standalone, is_standalone)
    text_indices = texts.owners(starts)
    bounds = np.append(np.searchsorted(starts, texts.starts), len(starts))
    offsets = texts.starts[text_indices]
    return TokenizedTexts(
        hash_spans(codes, starts, ends),
        text_indices,
        bounds,
        starts - offsets,
        ends - offsets,
    )


def _smith_waterman_best_cell(
    item: np.ndarray, passage: np.ndarray
) -> tuple[int, int, int]:
    """Return the highest Smith-Waterman score and its end positions in `item` and `passage`. Ties go to the first."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_scores = GAP * np.arange(len(passage) + 1)
    for item_end, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        # The gap penalty is linear, so a cumulative maximum can replace the inner loop over cells.
        row = np.maximum.accumulate(row - gap_scores) + gap_scores
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), item_end, passage_end)
    return best


def align_local(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment of two sequences, and its start and end in `passage`."""
    score, item_end, end = _smith_waterman_best_cell(item, passage)
    return (
        score,
        end - _smith_waterman_best_cell(item[:item_end][::-1], passage[:end][::-1])[2],
        end,
    )


def _max_alignment_span(item_length: int | Column) -> int | Column:
    """Return the maximum span of an alignment in words, beyond which gap penalties outweigh all matches."""
    return item_length * (1 + MATCH // -GAP)


def _prepare_benchmark_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Return each item's join key `item`, its `item_id`, and hashes of its `words` and `plain` and `gapped` n-grams.

    An item shorter than `seed_words` is treated as a single n-gram. `per_word` is the number of tokens in `words`
    per actual word, which exceeds one when the tokens are single letters.
    """

    def tokenize_items(rows: pa.RecordBatch) -> list:
        texts, records = Texts.of(rows), []
        words = split_words(texts)
        for text, hashes in zip(
            texts.strings, np.split(words.hashes, words.bounds[1:-1])
        ):
            shapes = (min(seed_words, len(hashes) or 1), 0), (seed_words, 1)
            letter_ratio = min(
                len(regex.findall(_UNSPACED_LETTER, text)) / max(len(hashes), 1), 1
            )
            tokens_per_word = 1 / (1 - letter_ratio + letter_ratio / _LETTERS_PER_WORD)
            records.append(
                (
                    hashes,
                    *[
                        hash_ngrams(hashes, np.zeros(len(hashes)), *shape)[1]
                        for shape in shapes
                    ],
                    tokens_per_word,
                )
            )
        return [rows["item_id"], *zip(*records)]

    texts = benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
    schema = "item_id long, words array<long>, plain array<long>, gapped array<long>, per_word double"
    items = map_batches(texts, tokenize_items, schema).filter(F.size("words") > 0)
    return items.distinct().withColumn("item", F.xxhash64("item_id", "words"))


def _select_rare_seeds(
    items: DataFrame, corpus: DataFrame, seed_words: int, max_seed_probability: float
) -> DataFrame:
    """Return (`item`, `seed`) pairs. A seed is an n-gram whose words are unlikely to co-occur by chance in `corpus`."""
    item_words = items.selectExpr(
        "item", "posexplode(arrays_zip(words, plain, gapped))"
    )
    item_words = item_words.selectExpr(
        "item", "pos", "col.words AS word", "col.plain", "col.gapped"
    )
    vocabulary = BloomFilter(item_words.select("word"))

    def count_words(rows: pa.RecordBatch) -> list:
        hashes = split_words(Texts.of(rows)).hashes
        words, counts = np.unique(
            hashes[vocabulary.admitted(hashes)], return_counts=True
        )
        # Count out-of-vocabulary words under hash 0, so that the counts sum to the corpus size.
        return [np.append(words, 0), np.append(counts, len(hashes) - counts.sum())]

    partial_counts = map_batches(corpus, count_words, "word long, uses long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    total = counts.selectExpr("coalesce(sum(uses), 0)").first()[0] + _UNSEEN_WORDS
    item_window = Window.partitionBy("item")
    pos_window = item_window.orderBy("pos")
    log_prob = F.expr(f"ln((coalesce(uses, 0) + 1) / {total})")
    ngram_log_probs = {
        "of_plain": F.sum(log_prob).over(pos_window.rowsBetween(0, seed_words - 1)),
        "of_gapped": F.sum(log_prob).over(pos_window.rowsBetween(0, seed_words))
        - F.lead(log_prob, seed_words - 1).over(pos_window),
    }
    return (
        salted_join(item_words, counts, "word", spread_by="item", how="left")
        .withColumns(ngram_log_probs)
        .selectExpr(
            "item",
            "pos",
            "stack(2, plain, of_plain, 0, gapped, of_gapped, 1) AS (seed, log_chance, skip)",
        )
        .filter("seed IS NOT NULL")
        .withColumn(
            "rank",
            F.row_number().over(item_window.orderBy("skip", "log_chance", "pos")),
        )
        .filter(
            (F.col("log_chance") <= math.log(max_seed_probability))
            | (F.col("rank") <= _MIN_SEEDS)
        )
        .select("item", "seed")
        .distinct()
    )


def _group_seed_hits(
    positions: np.ndarray, text_indices: np.ndarray, span: int
) -> Iterator[slice]:
    """Yield slices of the sorted `positions`, each from a single text and within `span` words of its first hit."""
    stops = np.minimum(
        np.searchsorted(positions, positions + span, "right"),
        np.searchsorted(text_indices, text_indices, "right"),
    )
    start = 0
    while start < len(positions):
        yield slice(start, stops[start])
        start = stops[start]


def _extract_candidate_passages(
    corpus: DataFrame,
    seed_filter: BloomFilter,
    shapes: list[tuple[int, int]],
    radius: int,
) -> DataFrame:
    """Extract passages within `radius` words of a seed, with their offset `origin` and the `seeds` at word `places`.

    Each of the `shapes` is a (seed length, skipped words) pair. A passage has at most four times `radius` words,
    even if the text contains an entire benchmark. Such a text is split into overlapping passages, so that every
    seed has its full context in one of them.
    """

    def extract_passages(rows: pa.RecordBatch) -> list:
        texts = Texts.of(rows)
        ids = list(zip(rows["text_id"].to_pylist(), rows["doc_id"].to_pylist()))
        words = split_words(texts)
        ngrams_by_shape = (
            hash_ngrams(words.hashes, words.owners, *shape) for shape in shapes
        )
        ngram_starts, ngrams = np.hstack(
            [
                np.stack(pair)[:, seed_filter.admitted(pair[1])]
                for pair in ngrams_by_shape
            ]
        )
        hit_order = np.argsort(ngram_starts, kind="stable")
        passages = []
        for group in _group_seed_hits(
            ngram_starts[hit_order], words.owners[ngram_starts[hit_order]], 2 * radius
        ):
            positions = ngram_starts[hit_order[group]]
            text_idx = words.owners[positions[0]]
            first = max(positions[0] - radius, words.bounds[text_idx])
            stop = min(positions[-1] + radius, words.bounds[text_idx + 1])
            origin = words.starts[first]
            end = words.ends[stop - 1]
            text = texts.strings[text_idx][origin:end]
            word_offsets = np.append(words.starts[first:stop], end) - origin
            passages.append(
                (
                    *ids[text_idx],
                    origin,
                    text,
                    word_offsets.astype(np.int32),
                    ngrams[hit_order[group]],
                    positions - first,
                )
            )
        return list(zip(*passages))

    return map_batches(
        corpus.withColumn("text_id", F.monotonically_increasing_id()),
        extract_passages,
        "text_id long, doc_id long, origin long, text string, cuts array<int>, seeds array<long>, places array<long>",
    )


def _within_reach(candidates: DataFrame) -> DataFrame:
    """Trim each candidate's passage to its item's maximum alignment span around the seed hits."""
    radius = _max_alignment_span(F.size("words"))
    word_offsets = F.col("cuts")
    start = F.get(
        word_offsets, F.greatest(F.col("first_hit") - radius, F.lit(0)).cast("int")
    )
    end = F.get(
        word_offsets,
        F.least(F.col("last_hit") + radius, F.size(word_offsets) - 1).cast("int"),
    )
    trimmed = {
        "text": F.substring("text", start + 1, end - start),
        "origin": F.col("origin") + start,
    }
    return candidates.withColumns(trimmed).select(
        "text_id", "doc_id", "item_id", "words", "needed", "origin", "text"
    )


def _align_candidates(rows: pa.RecordBatch) -> list:
    words = split_words(Texts.of(rows))
    matches = []
    for row, first, stop in zip(
        rows.drop_columns("text").to_pylist(), words.bounds, words.bounds[1:]
    ):
        score, start, end = align_local(
            np.array(row["words"]), words.hashes[first:stop]
        )
        if score < row["needed"]:
            continue
        span = (
            row["origin"] + words.starts[first + start],
            row["origin"] + words.ends[first + end - 1],
        )
        matches.append(
            (
                row["text_id"],
                row["doc_id"],
                row["item_id"],
                score,
                score / (MATCH * len(row["words"])),
                *span,
            )
        )
    return list(zip(*matches))


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    sufficient_words: int = 13,
    min_words: int = 5,
    seed_words: int = 3,
    max_seed_probability: float = 1e-7,
) -> DataFrame:
    """Find exact and fuzzy matches of `benchmark` items (`item_id`, `text`) in `documents` (`doc_id`, `text`).

    Matching ignores case and punctuation. An alignment is a match if it reaches `min_similarity` times the score of
    an exact copy, or the score of `sufficient_words` unchanged words, subject to a minimum of the score of
    `min_words`. Shorter items must appear in full, and then match regardless of how common their words are. Every
    passage that shares a seed with an item is aligned with it.

    Returns the best alignment per passage and item: `doc_id`, `item_id`, `score`, `similarity`, and its `start`
    and exclusive `end` in code points.

    Texts and items that are null or contain no words never match. Long texts are not truncated. Ties go to the
    first alignment. Duplicate items are deduplicated, duplicate documents produce duplicate matches, and null ids
    are preserved. Empty input returns no rows. Other columns are ignored.
    """
    corpus = select_id_and_text(documents)
    items = materialize(_prepare_benchmark_items(benchmark, seed_words))
    max_item_length, seed_lengths = items.selectExpr(
        "max(size(words))", f"collect_set(least(size(words), {seed_words}))"
    ).first()
    shapes = [(seed_words, 1), *[(length, 0) for length in seed_lengths]]
    seeds = materialize(
        _select_rare_seeds(items, corpus, seed_words, max_seed_probability)
    )
    passages = _extract_candidate_passages(
        corpus,
        BloomFilter(seeds.select("seed")),
        shapes,
        _max_alignment_span(max_item_length or 0),
    )
    passages = materialize(
        passages.withColumn("passage", F.monotonically_increasing_id())
    )

    hits = passages.selectExpr(
        "passage", "inline(arrays_zip(seeds, places)) AS (seed, place)"
    )
    pairs = salted_join(hits, seeds, "seed", spread_by="passage").groupBy(
        "passage", "item"
    )
    pairs = materialize(
        pairs.agg(F.min("place").alias("first_hit"), F.max("place").alias("last_hit"))
    )
    size = F.size("words")
    tokens_per_word = F.col("per_word")
    min_tokens = F.greatest(
        F.least(min_similarity * size, sufficient_words * tokens_per_word),
        F.least(size, min_words * tokens_per_word),
    )
    item_thresholds = items.select(
        "item", "item_id", "words", (MATCH * min_tokens).alias("needed")
    )
    candidates = salted_join(pairs, item_thresholds, "item", spread_by="passage")
    aligned = map_batches(
        _within_reach(candidates.join(passages, "passage")),
        _align_candidates,
        "text_id long, doc_id long, item_id long, score int, similarity double, start long, end long",
    )
    # Deduplicate matches found in both of two overlapping passages.
    return aligned.distinct().drop("text_id")


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and `match_count`, plus the columns of its best match.

    Similarity ties are broken by the lowest `item_id`, then the earliest start. For unmatched rows, `match_count`,
    `score` and `similarity` are 0 and the other match columns are null. Rows sharing a `doc_id` get the same result.
    """
    match = F.struct("item_id", "score", "similarity", "start", "end")
    best_match = F.min_by(match, F.struct(-F.col("similarity"), "item_id", "start"))
    summary = matches.groupBy("doc_id").agg(
        F.count("*").alias("match_count"), best_match.alias("best")
    )
    return (
        null_safe_join(documents.select("doc_id"), summary, "doc_id", "left")
        .selectExpr(
            "doc_id", "match_count IS NOT NULL AS contaminated", "match_count", "best.*"
        )
        .fillna(0, ["match_count", "score", "similarity"])
    )
