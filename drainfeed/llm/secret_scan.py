"""Credential detection using strict regex rules and a conditional random field (CRF) token tagger.

The tagger's features are each token's shape, the surrounding words and shapes, and the file kind. Corpora have no
secret labels, so it is trained on a sample of rule-labelled lines, augmented with synthetic credentials, hard
negatives and code inserted into those lines. Document text is never shuffled.
"""

import math
import re
from bisect import bisect_right
from itertools import accumulate
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drainfeed.llm.batches import (
    Texts,
    lower_code,
    map_batches,
    hash_spans,
    get_text_bytes,
    find_token_spans,
)
from drainfeed.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf, viterbi
from drainfeed.llm.frames import select_id_and_text, sample_by_hash
from drainfeed.llm.secret_examples import generate_synthetic_line

# Strict rules as (pattern, minimum secret length). Each pattern captures the secret in group 1.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = tuple(RULES)

_BLANK = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_FOREIGN = 8
_SYMBOL = 16

# Bin edges for token length, a token's character class transition rate, and a file's digit and syntax ratios.
_LENGTH_STEPS = (2, 4, 6, 8, 13, 20, 28)
_CHANGE_STEPS = (0.1, 0.25, 0.45)
_SHARE_STEPS = (0.005, 0.05)

# A shape encodes a token's character classes, length bin, transition rate bin, and adjacency to the previous token.
_SHAPE_DIMENSIONS = (_SYMBOL + 1, len(_LENGTH_STEPS) + 1, len(_CHANGE_STEPS) + 1, 2)
_SHAPES = math.prod(_SHAPE_DIMENSIONS)
_FILE_KINDS = (len(_SHARE_STEPS) + 1) ** 2

# Context window offsets for the shape and word features. The padding around each text covers these offsets.
_SHAPE_OFFSETS = (-2, -1, 0, 1, 2)
_WORD_OFFSETS = (-4, -3, -2, -1, 0, 1)

_MIN_WORD_COUNT = 10


class Span(NamedTuple):
    """A finding from `start` to `end`. The secret itself begins at `value_start`."""

    start: int
    end: int
    kind: str
    learned: bool
    value_start: int


class TrainingExample(NamedTuple):
    text: str
    file_kind: int
    secrets: list[tuple[int, int]]


def find_rule_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that meet its minimum secret length."""
    return sorted(
        Span(match.start(), match.end(), kind, False, match.start(1))
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    )


def _character_class(character: str) -> int:
    if not character.isalnum():
        return _BLANK if character.isspace() and character != "\n" else _SYMBOL
    if not character.isascii():
        return _FOREIGN
    return _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER


def classify_file_kinds(texts: Texts) -> np.ndarray:
    """Distinguish prose from data and code by each text's ratios of digits and of syntax characters such as `=`."""
    char_types = texts.mapped(
        lambda character: character.isdigit() + 2 * (character in "=:_{};"), np.uint8
    )
    counts = (
        texts.totals(texts.owners(np.flatnonzero(char_types == char_type)))
        for char_type in (1, 2)
    )
    digit_bins, syntax_bins = (
        np.digitize(count / np.maximum(texts.lengths, 1), _SHARE_STEPS)
        for count in counts
    )
    return digit_bins * (len(_SHARE_STEPS) + 1) + syntax_bins


class Tokens:
    """Texts tokenized into alphanumeric runs, single symbols and line breaks, with hashed `words` and `shapes`."""

    def __init__(self, texts: Texts):
        classes = texts.mapped(_character_class, np.uint8)
        self.starts, self.ends = find_token_spans(
            (classes > _BLANK) & (classes < _SYMBOL), classes == _SYMBOL
        )
        self.owners = texts.owners(self.starts)
        self.words = hash_spans(
            texts.mapped(lower_code, np.uint32), self.starts, self.ends
        )
        self.is_break = texts.codes[self.starts] == ord("\n")
        lengths = self.ends - self.starts
        transitions = np.cumsum(classes != np.roll(classes, 1), dtype=np.int32)
        shape_components = (
            np.bitwise_or.reduceat(classes, self.starts),
            np.digitize(lengths, _LENGTH_STEPS),
            np.digitize(
                (transitions[self.ends - 1] - transitions[self.starts]) / lengths,
                _CHANGE_STEPS,
            ),
            (self.starts == np.roll(self.ends, 1))
            & ~np.roll(self.is_break, 1)
            & ~self.is_break,
        )
        self.shapes = np.ravel_multi_index(shape_components, _SHAPE_DIMENSIONS).astype(
            np.int32
        )

    def features(
        self, file_kinds: np.ndarray, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return a matrix of feature indices with one row per template, and the total number of features."""
        word_ids = (
            pc.index_in(pa.array(self.words), pa.array(vocabulary))
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        templates = [
            *[(np.roll(self.shapes, -offset), _SHAPES) for offset in _SHAPE_OFFSETS],
            *[
                (np.roll(word_ids, -offset), len(vocabulary) + 1)
                for offset in _WORD_OFFSETS
            ],
            (
                (file_kinds * _SHAPES).astype(np.int32)[self.owners] + self.shapes,
                _FILE_KINDS * _SHAPES,
            ),
        ]
        base_indices = list(accumulate((size for _, size in templates), initial=0))
        return (
            np.stack(
                [values + base for (values, _), base in zip(templates, base_indices)]
            ),
            base_indices[-1],
        )


class Tagger(NamedTuple):
    vocabulary: np.ndarray
    chain: LinearChainCRF

    def tagged(self, texts: Texts) -> list[list[tuple[int, int]]]:
        """Return the (start, end) offsets of the secrets that Viterbi decoding predicts in each text."""
        tokens = Tokens(texts)
        emissions = self.chain.emissions(
            tokens.features(classify_file_kinds(texts), self.vocabulary)[0]
        )
        tags = viterbi(
            emissions, self.chain.transitions, *find_token_spans(~tokens.is_break)
        )
        spans_by_text = [[] for _ in texts.strings]
        for i in np.flatnonzero(tags != OUTSIDE):
            spans = spans_by_text[tokens.owners[i]]
            offset = texts.starts[tokens.owners[i]]
            in_span = tags[i] == INSIDE and tags[i - 1] != OUTSIDE
            spans.append(
                (
                    spans.pop()[0] if in_span else int(tokens.starts[i] - offset),
                    int(tokens.ends[i] - offset),
                )
            )
        return spans_by_text


def _label_lines(rows: pa.RecordBatch) -> list:
    texts, records = Texts.of(rows), []
    for text, kind, seed in zip(
        texts.strings, classify_file_kinds(texts).tolist(), rows["draw"].to_pylist()
    ):
        random = Random(seed)
        records += [
            (random.random(), bool(find_rule_spans(line)), line, kind)
            for line in text.split("\n")
            if line.strip()
        ]
    return list(zip(*records))


def sample_labelled_lines(
    documents: DataFrame, max_lines: int, max_characters: int
) -> list[TrainingExample]:
    """Randomly sample whole lines from about `max_lines` documents and label them with the rules.

    The sample is stratified: lines with and without a finding each get half of `max_lines` and `max_characters`.
    """
    sample = sample_by_hash(select_id_and_text(documents), max_lines, "doc_id")
    lines = map_batches(
        sample,
        _label_lines,
        "draw double, has_finding boolean, text string, file_kind int",
    )
    window = Window.partitionBy("has_finding").orderBy("draw", "text", "file_kind")
    selected_lines = (
        lines.filter(F.length("text") <= max_characters // 2)
        .withColumn("number", F.row_number().over(window))
        .filter(F.col("number") <= max_lines // 2)
        .withColumn(
            "characters", F.sum(F.length("text")).over(window.orderBy("number"))
        )
        .filter(F.col("characters") <= max_characters // 2)
    )
    return [
        TrainingExample(
            text, kind, [(span.value_start, span.end) for span in find_rule_spans(text)]
        )
        for _, text, kind in sorted(
            selected_lines.select("draw", "text", "file_kind").collect()
        )
    ]


def _make_synthetic_example(
    context: TrainingExample, random: Random
) -> TrainingExample:
    """Surround a synthetic line with a few words from `context`, which must contain no secrets."""
    words, (prefix, secret, suffix) = context.text.split(" "), generate_synthetic_line(
        random
    )
    index = random.randint(0, len(words))
    separator = random.choice("  \n")
    head = " ".join(words[max(0, index - 4) : index]) + separator + prefix
    text = (
        head
        + secret
        + suffix
        + random.choice(["", "", "."])
        + separator
        + " ".join(words[index : index + 4])
    )
    kind = random.choice([context.file_kind, random.randrange(_FILE_KINDS)])
    return TrainingExample(
        text, kind, [(len(head), len(head) + len(secret))] if secret else []
    )


def train_tagger(
    documents: DataFrame,
    max_lines: int = 2000,
    max_characters: int = 500_000,
    synthetic_count: int = 12_000,
) -> Tagger:
    """Fit the tagger on lines from `sample_labelled_lines` plus `synthetic_count` synthetic examples built on them."""
    examples = sample_labelled_lines(documents, max_lines, max_characters)
    random = Random(0)
    contexts = [
        TrainingExample("", 0, []),
        *[example for example in examples if not example.secrets],
    ]
    examples += [
        _make_synthetic_example(random.choice(contexts), random)
        for _ in range(synthetic_count)
    ]

    texts = Texts([example.text for example in examples])
    tokens = Tokens(texts)
    tags = np.full(len(tokens.starts), OUTSIDE)
    for example, offset in zip(examples, texts.starts):
        for start, end in example.secrets:
            first_token = np.searchsorted(tokens.ends, offset + start, "right")
            tags[first_token : np.searchsorted(tokens.starts, offset + end)] = INSIDE
            tags[first_token] = BEGIN
    words, counts = np.unique(tokens.words, return_counts=True)
    vocabulary = words[counts >= _MIN_WORD_COUNT]
    features, feature_count = tokens.features(
        np.array([example.file_kind for example in examples]), vocabulary
    )
    return Tagger(vocabulary, fit_crf(features, tags, feature_count))


def _merge_learned_spans(
    text: str, strict: list[Span], tagged: list[tuple[int, int]]
) -> list[Span]:
    """Return the `strict` spans plus any `tagged` spans that are not fully contained in one of them."""
    starts = [span.start for span in strict]
    max_ends = list(accumulate((span.end for span in strict), max, initial=0))
    spans = list(strict)
    for start, end in tagged:
        if end > max_ends[bisect_right(starts, start)]:
            is_assignment = (
                text[max(0, start - 8) : start].rstrip(" \"'>").endswith((":", "="))
            )
            spans.append(
                Span(start, end, "assign" if is_assignment else "access", True, start)
            )
    return sorted(spans)


def find_secrets(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Find credentials in `documents` (`doc_id`, `text`), training a tagger on them if none is given.

    Returns one row per input row: `doc_id` and its `spans` in text order, with the fields of `Span`. Offsets are in
    code points and end-exclusive. All `RULES` matches are included. Additional spans from the tagger are marked
    `learned`, with kind "assign" after a colon or equals sign and "access" otherwise.

    Null and empty texts have no spans, and long texts are not truncated. Decoding ties resolve to `OUTSIDE`.
    Duplicate rows get identical spans, and a null `doc_id` is passed through. Empty input produces empty output.
    Other columns are ignored.
    """
    tagger = tagger or train_tagger(documents)
    combined_pattern = "|".join(pattern for pattern, _ in RULES.values())

    def scan_batch(rows: pa.RecordBatch) -> list:
        texts = Texts.of(rows)
        may_match = pc.match_substring_regex(
            get_text_bytes(rows), combined_pattern
        ).to_pylist()
        strict = [
            find_rule_spans(text) if is_candidate else []
            for text, is_candidate in zip(texts.strings, may_match)
        ]
        return [
            rows["doc_id"],
            list(
                map(_merge_learned_spans, texts.strings, strict, tagger.tagged(texts))
            ),
        ]

    span_schema = "struct<start: long, end: long, kind: string, learned: boolean, value_start: long>"
    return map_batches(
        select_id_and_text(documents),
        scan_batch,
        f"doc_id long, spans array<{span_schema}>",
    )
