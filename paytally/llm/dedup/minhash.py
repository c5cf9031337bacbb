"""MinHash signatures of word shingles and near-duplicate search over an inverted index."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import xxhash

from paytally.llm.support.tasks import lengths_to_offsets
from paytally.llm.support.words import WordRule

_WORD_RULE = WordRule(lower=True)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and candidate search for near-duplicate detection.

    Texts are split on ASCII whitespace, and A to Z are lowercased. Each text is represented by its
    set of distinct shingles. A text shorter than the shingle width has one shingle, and a text
    without words has none.

    Attributes:
        shingle_words: the number of words per shingle.
        similarity: the minimum Jaccard similarity for two sets to be near duplicates.
        coordinates: the signature length.
        miss_rate: the false negative rate for a pair exactly at the similarity threshold. It falls
            steeply for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    coordinates: int = 128
    miss_rate: float = 1e-7

    @cached_property
    def match_threshold(self) -> int:
        """The minimum number of matching signature coordinates for two sets to be compared."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        threshold = next(
            k for k, prob in enumerate(binomial_cdf) if prob > self.miss_rate
        )
        if not threshold:
            raise ValueError("too few coordinates for this similarity and miss rate")
        return threshold

    @cached_property
    def _multipliers(self) -> np.ndarray:
        odd_multipliers = [
            xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(self.coordinates)
        ]
        return np.array(odd_multipliers, np.uint64)[:, None]

    def sketch(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[int, bytes | None, np.ndarray | None]]:
        """Yield the shingle count, shingle set digest and MinHash signature of each text.

        A signature is an array of tokens, each encoding a coordinate and its value.
        """
        words = _WORD_RULE.split(texts)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )
        for word_hashes in words.by_text(vocab_hashes[words.codes]):
            if len(word_hashes):
                shingles = self._shingle_hashes(word_hashes)
                yield len(shingles), xxhash.xxh3_128_digest(shingles), self._signature(
                    shingles
                )
            else:
                yield 0, None, None

    def _shingle_hashes(self, words: np.ndarray) -> np.ndarray:
        hashes = words
        for shift in range(1, min(self.shingle_words, len(words))):
            hashes = hashes[:-1] * _HASH_MULTIPLIER + words[shift:]
        return _sorted_unique(hashes ^ (hashes >> 32))

    def _signature(self, shingles: np.ndarray) -> np.ndarray:
        min_hashes = np.full(self.coordinates, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self._multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        coordinate = np.arange(self.coordinates, dtype=np.uint64)
        return (min_hashes - min_hashes % self.coordinates + coordinate).view(np.int64)

    def link(
        self,
        texts: Sequence[bytes],
        shared_tokens: Sequence[np.ndarray],
        prefixes: Sequence[Sequence[int]],
        labels: np.ndarray,
        probes: Sequence[int],
    ) -> Iterator[tuple[int, int]]:
        """Yield enough verified edges to connect each probe to all matches in its posting lists.

        Candidates come from merging a probe's short posting lists, those of its prefix tokens. Its
        long lists are skipped, and collisions on them are counted from the signatures (Li, Lu and
        Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008).
        Candidates already in the probe's component are also skipped, so a cluster of near
        duplicates costs about one comparison and one edge per text.

        Args:
            shared_tokens: for each text, the signature tokens that also occur in another set.
            prefixes: for each text, the tokens under which it is indexed.
            labels: for each text, a component label shared by texts known to be connected.
        """
        posting_lists = _build_inverted_index(prefixes)
        signatures = self._by_coordinate(shared_tokens)
        shingle_sets = _ExactShingleSets(texts, self.shingle_words)
        min_similarity = Fraction(self.similarity).limit_denominator()
        labels = labels.copy()
        for probe in probes:
            postings = np.concatenate(
                [posting_lists[token] for token in prefixes[probe]]
            )
            candidates = _sorted_unique(postings[labels[postings] != labels[probe]])
            collisions = (signatures[candidates] == signatures[probe]).sum(axis=1)
            candidates = candidates[collisions >= self.match_threshold]
            for match in shingle_sets.similar(probe, candidates, min_similarity):
                if labels[match] != labels[probe]:
                    labels[labels == labels[match]] = labels[probe]
                    yield probe, match

    def _by_coordinate(self, shared_tokens: Sequence[np.ndarray]) -> np.ndarray:
        # Coordinates without a shared token hold the text's index as a non-colliding placeholder.
        signatures = np.repeat(
            np.arange(len(shared_tokens))[:, None], self.coordinates, axis=1
        )
        for signature, tokens in zip(signatures, shared_tokens):
            signature[tokens.view(np.uint64) % self.coordinates] = tokens
        return signatures


def _build_inverted_index(prefixes: Sequence[Sequence[int]]) -> dict[int, np.ndarray]:
    posting_lists = defaultdict(list)
    for text_index, tokens in enumerate(prefixes):
        for token in tokens:
            posting_lists[token].append(text_index)
    return {token: np.array(postings) for token, postings in posting_lists.items()}


class _ExactShingleSets:
    """Exact shingle sets for a batch of texts, with ids derived from words rather than hashes."""

    def __init__(self, texts: Sequence[bytes], width: int):
        words = _WORD_RULE.split(texts)
        self._sets = [
            _sorted_unique(ids[ids >= 0])
            for ids in words.by_text(words.window_ids(width))
        ]
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        self._marked = np.zeros(len(words.codes), bool)

    def similar(
        self, probe: int, candidates: np.ndarray, min_similarity: Fraction
    ) -> list[int]:
        """Return candidates whose Jaccard similarity to the probe is at least ``min_similarity``."""
        # A text shorter than a shingle matches only its exact duplicates, which are never indexed.
        candidates = candidates[self._sizes[candidates] > 0]
        if not len(candidates):
            return []
        sizes = self._sizes[candidates]
        self._marked[self._sets[probe]] = True
        in_probe = self._marked[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        self._marked[self._sets[probe]] = False
        intersection = np.add.reduceat(
            in_probe, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = self._sizes[probe] + sizes - intersection
        return candidates[
            intersection * min_similarity.denominator
            >= union * min_similarity.numerator
        ].tolist()
