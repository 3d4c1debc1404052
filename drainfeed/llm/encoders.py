"""Three tokenizer libraries behind one interface: counts for many texts, and for one its tokens with offsets."""

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from drainfeed.llm.packing import SPLIT_PATTERN
from drainfeed.llm.packing import Tokenizer as RankTokenizer

# Steps of a tokenizer that never look across white space. The last is the split of BPE with word ends.
_PER_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_DROPPING_PRETOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# A worker remembers the counts of at most so many words of up to so many bytes, about 250 MB, and then starts anew.
_REMEMBERED_WORDS = 1 << 21
_LONGEST_REMEMBERED = 40

# No rule of a normalizer or a split looks further than so many characters beyond the word that it works on.
_LOOKAROUND = 16


class Tokens(NamedTuple):
    """`ids`, their `starts` in code points, and whether each begins at a boundary that no merge can cross."""

    ids: np.ndarray
    starts: np.ndarray
    is_boundary: np.ndarray


def _decode_utf8(texts: list[bytes]) -> list[str]:
    return [text.decode("utf-8", "replace") for text in texts]


def _get_pipeline_steps(part: dict | None, sequence_key: str) -> list[dict]:
    return part.get(sequence_key, [part]) if part else []


def _supports_per_word_counting(setup: dict) -> bool:
    """Whether this tokenizer drops white space and is sure to give a text just the tokens of its words."""
    splits = _get_pipeline_steps(setup["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _PER_WORD_NORMALIZERS
            for step in _get_pipeline_steps(setup["normalizer"], "normalizers")
        )
        and any(step in _WHITESPACE_DROPPING_PRETOKENIZERS for step in splits[:1])
        and all(step["type"] == "ByteLevel" for step in splits[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in setup["added_tokens"]
        )
    )


class HuggingFaceEncoder:
    """A `.json` file of the `tokenizers` library, which encodes each word of its pre-tokenizer on its own.

    Attributes:
        reach: within so many characters of a cut, a special token or a rule may have been cut too.
    """

    def __init__(self, content: bytes):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        setup = json.loads(content)
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_counts = {} if _supports_per_word_counting(setup) else None
        self.reach = _LOOKAROUND + max(
            (len(token["content"]) for token in setup["added_tokens"]), default=0
        )

    def tokens(self, text: str) -> Tokens:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoded.offsets], int)
        words = np.array(encoded.word_ids, int)
        return Tokens(
            np.array(encoded.ids, int), starts, np.diff(words, prepend=-1) != 0
        )

    def counts(self, texts: pa.StringArray) -> np.ndarray:
        if self._word_counts is None:
            return self._lengths(texts.cast(pa.binary()).to_pylist())
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().cast(pa.binary()).dictionary_encode()
        running = np.append(
            0,
            np.cumsum(
                self._remembered(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            ),
        )
        return np.diff(running[words.offsets.to_numpy()])

    def _lengths(self, texts: list[bytes]) -> np.ndarray:
        encoded = self._tokenizer.encode_batch_fast(
            _decode_utf8(texts), add_special_tokens=False
        )
        return np.fromiter(map(len, encoded), np.int64)

    def _remembered(self, words: list[bytes]) -> np.ndarray:
        if len(self._word_counts) > _REMEMBERED_WORDS:
            self._word_counts.clear()
        counts = np.array([self._word_counts.get(word, -1) for word in words], np.int64)
        new = [words[at] for at in np.flatnonzero(counts < 0)]
        counts[counts < 0] = lengths = self._lengths(new)
        self._word_counts.update(
            pair
            for pair in zip(new, lengths.tolist())
            if len(pair[0]) <= _LONGEST_REMEMBERED
        )
        return counts


class SentencePieceEncoder:
    """A `.model` file of SentencePiece. It has no words, but no merge joins characters that meet in no piece."""

    def __init__(self, content: bytes):
        self._model = model = SentencePieceProcessor(model_proto=content)
        is_spelt = [
            not (model.is_byte(piece) or model.is_unknown(piece))
            for piece in range(len(model))
        ]
        self._pieces = [
            model.id_to_piece(piece) if is_spelt[piece] else ""
            for piece in range(len(model))
        ]
        self._joinable = {
            piece[at : at + 2] for piece in self._pieces for at in range(len(piece) - 1)
        }
        self.reach = _LOOKAROUND + max(map(len, self._pieces))

    def tokens(self, text: str) -> Tokens:
        encoded = self._model.encode(text, out_type="offset_mapping")
        pieces = [self._pieces[piece] for piece in encoded["ids"]]
        is_apart = [
            before[-1:] + piece[:1] not in self._joinable
            for before, piece in zip(["", *pieces], pieces)
        ]
        starts = [start for start, _ in encoded["offsets"]]
        return Tokens(
            np.array(encoded["ids"], int),
            np.array(starts, int),
            np.array(is_apart, bool),
        )

    def counts(self, texts: pa.StringArray) -> np.ndarray:
        encoded = self._model.encode(
            _decode_utf8(texts.cast(pa.binary()).to_pylist()), num_threads=1
        )
        return np.fromiter(map(len, encoded), np.int64)


class TiktokenEncoder:
    """A `.tiktoken` file of byte-level ranks, as packing uses it. No merge leaves a word of `SPLIT_PATTERN`."""

    reach = _LOOKAROUND

    def __init__(self, content: bytes):
        self._tokenizer = RankTokenizer(content)
        spelt = self._tokenizer.encoding.token_byte_values()
        self._sizes = np.zeros(self._tokenizer.end_id, int)
        self._sizes[list(map(self._tokenizer.encoding.encode_single_token, spelt))] = (
            list(map(len, spelt))
        )

    def tokens(self, text: str) -> Tokens:
        raw = text.encode()
        ids = self._tokenizer.encode([raw])[0][:-1].astype(int)
        first_bytes = np.cumsum(self._sizes[ids]) - self._sizes[ids]
        # A token may begin inside a character, and then begins no word.
        begins_character = np.frombuffer(raw, np.uint8) & 0xC0 != 0x80
        starts = np.cumsum(begins_character)[first_bytes] - 1
        word_starts = [word.start() for word in regex.finditer(SPLIT_PATTERN, text)]
        return Tokens(
            ids, starts, begins_character[first_bytes] & np.isin(starts, word_starts)
        )

    def counts(self, texts: pa.StringArray) -> np.ndarray:
        ended = self._tokenizer.encode(texts.cast(pa.binary()).to_pylist())
        return np.fromiter(map(len, ended), np.int64, len(texts)) - 1


Encoder = HuggingFaceEncoder | SentencePieceEncoder | TiktokenEncoder

ENCODERS_BY_EXTENSION = {
    ".json": HuggingFaceEncoder,
    ".model": SentencePieceEncoder,
    ".tiktoken": TiktokenEncoder,
}
