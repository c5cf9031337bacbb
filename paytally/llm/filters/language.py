"""Language identification using averaged, hashed subword embeddings and a linear softmax.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017. It is
trained on a bounded sample, and each prediction depends only on the full text of one document.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import chain, product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    make_valid_utf8,
    substring,
)

from paytally.llm.support.tables import temp_column_name, uniform
from paytally.llm.support.tasks import text_udf, utf8_bytes

UNDETERMINED = "und"

# The predicted language must be more likely than all others combined.
MIN_PROBABILITY = 0.5

_MAX_SUBWORD_CHARS = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_LANGUAGES = 2_000

# Hold out every Nth example for calibration.
_CALIBRATION_SHARE = 6
_CALIBRATION_SNIPPETS = 4_000

# Embeddings are summed in chunks that end at word boundaries, bounding memory for any text length.
_PASSAGE = re.compile(r".{1,4000}\S{0,4000}", re.DOTALL)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    Attributes:
        max_documents: maximum number of labelled documents, split evenly across languages.
        excerpt_chars: characters sampled from each document, at a random offset. Together with
            ``max_documents``, this bounds the text held in memory.
        bucket_bits: subwords are hashed into ``2 ** bucket_bits`` embeddings.
        steps: maximum number of gradient steps, each on a random snippet of one excerpt.
    """

    max_documents: int = 12_000
    excerpt_chars: int = 1_000
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 20_000
    learning_rate: float = 0.2
    seed: int = 0


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Return a lookup table mapping each code point to its lowercase form, or 0 for non-letters."""
    lowercased = (
        ord(c.lower()[0]) if c.isalpha() else 0
        for c in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(lowercased, np.uint32)


def hash_subwords(text: str, bucket_bits: int) -> np.ndarray:
    """Hash each word's character 1- to 4-grams into buckets, including word boundary markers."""
    code_points = np.frombuffer(
        unicodedata.normalize("NFC", f" {text} ").encode("utf-32-le"), "<u4"
    )
    letters = _lowercase_letter_table().take(code_points)
    in_word = letters != 0
    hashes = (letters + 1) * _HASH_MULTIPLIER
    subword_hashes = [hashes[in_word]]
    is_subword = in_word[:-1] | in_word[1:]
    for offset in range(1, _MAX_SUBWORD_CHARS):
        hashes = (hashes[:-1] + letters[offset:]) * _HASH_MULTIPLIER
        subword_hashes.append(hashes[is_subword])
        is_subword = is_subword[:-1] & in_word[offset:-1]
    return np.concatenate(subword_hashes) >> (32 - bucket_bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size is set by ``TrainingConfig``, not by corpus size.

    Subwords unseen in training have zero embeddings, and there is no bias term, so text in an
    unknown script gets a near-uniform distribution over languages.

    Attributes:
        sharpness, doubt: calibration parameters. The logits of a text with ``n`` subwords are
            scaled by ``sharpness * n / (n + doubt)``, since a mean over few subwords is noisier.
    """

    languages: Sequence[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 0.0

    def features(self, text: str) -> np.ndarray:
        """Return the embedding indices of the text's subwords."""
        return hash_subwords(text, len(self.embeddings).bit_length() - 1)

    def logits(self, text: str) -> tuple[np.ndarray, int]:
        """Return the uncalibrated score for each language and the text's subword count."""
        total = np.zeros(self.embeddings.shape[1])
        count = 0
        for passage in _PASSAGE.findall(text):
            features = self.features(passage)
            total += np.einsum("ij->j", self.embeddings.take(features, axis=0))
            count += len(features)
        return self.weights @ total / max(count, 1), count

    def probabilities(self, logits: np.ndarray, count: int | np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities for a text with ``count`` subwords."""
        return _softmax(logits * self.sharpness * count / (count + self.doubt))

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability. Ties go to the first language."""
        logits, count = self.logits(text)
        if not (count and self.languages):
            return UNDETERMINED, 0.0
        probs = self.probabilities(logits, count)
        return self.languages[probs.argmax()], float(probs.max())


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``. The result does not depend on partitioning.

    Rows with no label or no letters are ignored, and duplicate texts count once. If no rows are
    usable, the model has no languages and predicts undetermined for every text.
    """
    examples = _sample_examples(labelled_df, config)
    languages = sorted({language for language, _ in examples})
    rng = np.random.default_rng(config.seed)
    model = LanguageModel(
        languages,
        np.zeros((1 << config.bucket_bits, config.dimensions), np.float32),
        rng.normal(0, config.dimensions**-0.5, (len(languages), config.dimensions)),
    )
    train_examples = sorted(
        (languages.index(language), text) for language, text in examples
    )
    calibration_examples = train_examples[_CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE]
    del train_examples[_CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE]
    _run_sgd(model, train_examples, config, rng)
    return _calibrate(model, calibration_examples, rng)


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and ``rejected`` for each row.

    A row is rejected unless its score exceeds ``min_probability``. Text that is null or has no
    letters is labelled ``und`` with score 0. Rows are classified independently, so ids may be null
    or duplicated. Empty input returns no rows, and other columns are ignored.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents.sparkSession, model).alias("best")
    )
    is_rejected = col("best.score") <= min_probability
    return predictions.select("doc_id", "best.*", is_rejected.alias("rejected"))


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all columns."""
    prediction_col = temp_column_name()
    predictions = documents.withColumn(
        prediction_col, _predict_language(documents.sparkSession, model)
    )
    return predictions.filter(col(prediction_col)["score"] > min_probability).drop(
        prediction_col
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(texts: Sequence[bytes]) -> list[tuple[str, float]]:
        return [
            broadcast_model.value.predict(text.decode(errors="replace"))
            for text in texts
        ]

    return text_udf(spark, predict, "lang_pred string, score double")(utf8_bytes())


def _sample_examples(
    labelled_df: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    has_letter = col("text").rlike(r"\p{L}")
    valid_df = labelled_df.select("lang", "text").filter(
        col("lang").isNotNull() & has_letter
    )
    counts = valid_df.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {_MAX_LANGUAGES} values, so it is not a language"
        )
    if not counts:
        return []
    quota = config.max_documents / len(counts)
    fractions = create_map(
        *map(lit, chain(*[(lang, quota / count) for lang, count in counts]))
    )

    max_offset = greatest(F.length("text") - config.excerpt_chars, lit(0))
    start = (uniform("lang", "text") * max_offset).cast("int") + 1
    excerpt = make_valid_utf8(substring("text", start, config.excerpt_chars))
    sampled_df = valid_df.filter(uniform("text") < fractions[col("lang")]).withColumn(
        "text", excerpt
    )
    ordered_df = (
        sampled_df.filter(has_letter).distinct().orderBy(uniform("text"), "lang")
    )
    return [tuple(row) for row in ordered_df.limit(config.max_documents).collect()]


def _sample_snippets(
    examples: Sequence[tuple[int, str]], max_snippets: int, rng: np.random.Generator
) -> Iterator[tuple[int, str]]:
    """Yield random labelled snippets of the examples, from one word to a paragraph long."""
    for _ in range(min(max_snippets, 20 * len(examples))):
        label, text = examples[rng.integers(len(examples))]
        words = text.split()
        length = int(2 ** rng.uniform(0, 6.5))
        start = rng.integers(max(len(words) - length, 0) + 1)
        if any(map(str.isalpha, snippet := " ".join(words[start : start + length]))):
            yield label, snippet


def _run_sgd(
    model: LanguageModel,
    examples: Sequence[tuple[int, str]],
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with SGD on the log loss, decaying the learning rate to zero."""
    snippets = list(_sample_snippets(examples, config.steps, rng))
    for step, (label, text) in enumerate(snippets):
        buckets, counts = np.unique(model.features(text), return_counts=True)
        freqs = counts / counts.sum()
        hidden = freqs @ model.embeddings[buckets]
        error = -_softmax(model.weights @ hidden)
        error[label] += 1
        error *= config.learning_rate * (1 - step / len(snippets))
        # Scale the update so the change in the mean embedding is independent of snippet length.
        model.embeddings[buckets] += np.outer(
            freqs / (freqs @ freqs), error @ model.weights
        )
        model.weights[:] += np.outer(error, hidden) / len(hidden)


def _calibrate(
    model: LanguageModel, examples: Sequence[tuple[int, str]], rng: np.random.Generator
) -> LanguageModel:
    """Return the model calibrated by grid search for the lowest log loss on held-out examples."""
    snippets = list(_sample_snippets(examples, _CALIBRATION_SNIPPETS, rng))
    if not snippets:
        return model
    logits, counts = map(np.vstack, zip(*[model.logits(text) for _, text in snippets]))
    # Label smoothing (Platt, 1999) prevents overconfidence when the sample is classified perfectly.
    smoothing = 1 / (len(snippets) + 2)
    targets = np.eye(len(model.languages))[[label for label, _ in snippets]]
    targets = targets * (1 - smoothing) + smoothing / len(model.languages)

    def compute_log_loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, counts) + 1e-12)
        ).sum()

    grid = product(np.geomspace(0.25, 16, 19), [0, 4, 16, 64, 256])
    return min(
        (replace(model, sharpness=s, doubt=d) for s, d in grid), key=compute_log_loss
    )
