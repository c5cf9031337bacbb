"""Load and broadcast a ``tokenizers`` tokenizer file, and encode text with it in Spark tasks."""

import os
import re
import string
from collections.abc import Sequence
from functools import cached_property, lru_cache
from itertools import batched, chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from paytally.llm.support.words import Splitter, WordRule, split_before_spaces

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_IDS_TYPE = pa.list_(pa.int32())
# One splitter for tokenizers that drop whitespace, one for those that attach it to the next word.
_SPLITTERS = WordRule().split, split_before_spaces
_TEXTS_PER_CALL = 2_000
_MEMORY_BYTES = 96 << 20
_PROBE_TEXT = "It's a\ttest,  of 12 3\n\nwords \r\v\f. -"


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[str]:
    """Broadcast a tokenizer file (a few megabytes regardless of corpus size) to the executors."""
    definition = Path(path or default_tokenizer()).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(definition)


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize text and split it into the pre-tokens that the model encodes independently."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    text = text if normalizer is None else normalizer.normalize_str(text)
    return (
        [text]
        if pre_tokenizer is None
        else [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
    )


class _PlainWordEncoder:
    """Fast path that passes alphabetic words directly to the BPE model.

    A word may end in one punctuation mark. The library spends most of its time tracking offsets
    during normalization and pre-tokenization. For these words, both steps reduce to a per-character
    mapping, which is precomputed from the tokenizer.
    """

    _LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
    _MARKS = ",.;:!?"

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        pre_tokenized = {
            letter: _pre_tokenize(tokenizer, f"a{letter}a") for letter in self._LETTERS
        }
        char_map = {
            letter: parts[0][1:-1]
            for letter, parts in pre_tokenized.items()
            if len(parts) == 1
        }
        self._spellings = str.maketrans(char_map)
        self._endings = {mark: self._in_full(mark) for mark in ["", *self._MARKS]}
        self._plain = re.compile(f"([{''.join(char_map)}a]+)([{self._MARKS}]?)")

        letter_pairs = "".join(map("".join, product(string.ascii_letters, repeat=2)))
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe_words = [
            letter_pairs,
            *char_map,
            *added_tokens,
            *(f"a{mark}" for mark in self._MARKS),
        ]
        if any(self.encode(word) != self._in_full(word) for word in probe_words):
            self.encode = self._in_full

    def encode(self, word: str) -> list[int]:
        """Encode a word, falling back to the full tokenizer if the fast path does not apply."""
        if not (match := self._plain.fullmatch(word)):
            return self._in_full(word)
        tokens = self._model.tokenize(match[1].translate(self._spellings))
        return [token.id for token in tokens] + self._endings[match[2]]

    def _in_full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class Encoder:
    """Encodes text to token ids without special tokens, truncation or padding.

    Attributes:
        split: Splits texts into words that can be encoded independently without changing the ids.
            None if tokens can span word boundaries.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.split = next(filter(self._keeps_ids, _SPLITTERS), None)
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _IDS_TYPE)

    def _keeps_ids(self, split: Splitter) -> bool:
        def split_words(text: str) -> list[bytes]:
            words = split([text.encode()])
            return words.vocabulary.take(words.codes).to_pylist()

        pre_tokens_by_word = [
            _pre_tokenize(self.tokenizer, word.decode())
            for word in split_words(_PROBE_TEXT)
        ]
        if list(chain(*pre_tokens_by_word)) != _pre_tokenize(
            self.tokenizer, _PROBE_TEXT
        ):
            return False
        # Added tokens are matched before any splitting, and may contain or strip whitespace.
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        text = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        expected_ids = self._encode_whole([text.encode()]).flatten()
        return expected_ids.equals(self._encode_whole(split_words(text)).flatten())

    @cached_property
    def _plain_words(self) -> _PlainWordEncoder:
        return _PlainWordEncoder(self.tokenizer)

    def encode_words(self, words: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids for each word."""
        encode = self._plain_words.encode
        return pa.array(
            [encode(word.decode(errors="replace")) for word in words], _IDS_TYPE
        )

    def _encode_whole(self, texts: Sequence[bytes]) -> pa.ListArray:
        chunks = [pa.array([], _IDS_TYPE)]
        for batch in batched(texts, _TEXTS_PER_CALL):
            decoded = [text.decode(errors="replace") for text in batch]
            encodings = self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS_TYPE))
        return pa.concat_arrays(chunks)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids for each text, tokenizing only uncached words where possible."""
        if self.split is None:
            return self._encode_whole(texts)
        words = self.split(texts)
        ids = self._encode_distinct(words.vocabulary).take(words.codes)
        return pa.ListArray.from_arrays(ids.offsets.take(words.bounds), ids.values)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._known_words, value_set=words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self.encode_words(new_words.to_pylist())
        ids = pa.concat_arrays([self._known_ids.filter(matches.is_valid()), new_ids])
        # Frequent words appear early, so a full cache just stops growing and needs no eviction.
        if self._known_words.nbytes + self._known_ids.nbytes < _MEMORY_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        inverse_indices = np.empty(len(words), np.int64)
        inverse_indices[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(words)
        )
        return ids.take(inverse_indices)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per worker across tasks."""
    return Encoder(definition)
