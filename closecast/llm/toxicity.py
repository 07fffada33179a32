"""Scoring texts for toxicity with a recurrent network over characters and words.

A word enters the network as its own hashed embedding beside the sum of those of its character
n-grams, so misspelt and inflected words are still recognised. The network reads overlapping windows
of words, and a text is as toxic as its worst window. One bad passage thus shows at the end of a
long text just as it would alone. Labels are per document, so training too goes by the worst window.

The network is fitted on a bounded sample of the labelled documents. Scoring is one pass over all
documents, without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm import batches, corpus, recurrent
from closecast.llm.batches import Words
from closecast.llm.corpus import DOC_KEY

WINDOW_WORDS = 48
WINDOW_STRIDE = 36
WINDOWS_PER_PASS = 512

# A word with more n-grams than this has their sum scaled down, so that length alone says nothing.
GRAM_BYTES = 5
FULL_WEIGHT_GRAMS = 12

TABLE_BITS = 20
EMBEDDING_WIDTH = 4
HIDDEN_WIDTH = 8

# A feature starts out as evidence only if chance would rarely give it so many toxic documents.
MAX_LOG_ODDS = 6.0


@dataclass(frozen=True)
class TrainingConfig:
    """The sample has, of each label, at most ``docs_per_label`` whole documents, and ends with the
    one that reaches ``bytes_per_label``. Training takes ``steps`` batches of ``batch_docs`` each.
    """

    docs_per_label: int = 3000
    bytes_per_label: int = 8 << 20
    steps: int = 300
    batch_docs: int = 32
    rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


class _EncodedTexts:
    """Texts as windows of word numbers, and the table rows of each distinct word."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        words = Words.of(texts)
        spelling = batches.lower_case(words.data)
        hashes, self.word = batches.factorize(words.hashes(spelling))
        self.bounds = words.bounds
        self.word_rows = _embedding_indices(hashes)

        # Each distinct word is spelt out between two blanks, and cut into all its n-grams.
        example = np.zeros(len(hashes), np.int64)
        example[self.word] = np.arange(len(self.word))
        starts = words.starts[example]
        lengths = (words.ends - words.starts)[example]
        framed = np.maximum(lengths + 2, GRAM_BYTES)
        frames = batches.lengths_to_offsets(framed)[:-1]
        spelt = np.zeros(framed.sum(), np.uint8)
        spelt[batches.concat_ranges(frames + 1, lengths)] = spelling[
            batches.concat_ranges(starts, lengths)
        ]
        grams = batches.uint64_windows(spelt)[
            batches.concat_ranges(frames, framed - GRAM_BYTES + 1)
        ]
        self.gram_rows = _embedding_indices(
            batches.mix64(grams & batches.LOW_BYTE_MASKS[GRAM_BYTES])
        )
        self.gram_bounds = batches.lengths_to_offsets(framed - GRAM_BYTES + 1)
        weights = np.minimum(FULL_WEIGHT_GRAMS / np.diff(self.gram_bounds), 1)
        self.gram_weights = weights.astype(np.float32)[:, None]

        # The last window ends with its text. A text without words has one empty window.
        beyond = np.maximum(np.diff(words.bounds) - WINDOW_WORDS, 0)
        counts = 1 - (-beyond // WINDOW_STRIDE)
        self.window_bounds = batches.lengths_to_offsets(counts)
        text = batches.parent_indices(self.window_bounds)
        shift = np.minimum(
            batches.concat_ranges(0, counts) * WINDOW_STRIDE, beyond[text]
        )
        self.starts = words.bounds[text] + shift
        self.ends = words.bounds[text + 1]

    def windows(self, chosen) -> np.ndarray:
        """The word at each step of the chosen windows, and -1 beyond the end of a text."""
        places = self.starts[chosen] + np.arange(WINDOW_WORDS)[:, None]
        inside = places < self.ends[chosen]
        words = np.full(places.shape, -1)
        words[inside] = self.word[places[inside]]
        return words

    def grams_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table rows of these words' n-grams, and how many each word has."""
        counts = np.diff(self.gram_bounds)[words]
        return (
            self.gram_rows[batches.concat_ranges(self.gram_bounds[words], counts)],
            counts,
        )


@dataclass(frozen=True)
class ToxicityClassifier:
    """The table of ``embeddings`` that words and n-grams are hashed into, and the ``network``."""

    embeddings: np.ndarray
    network: recurrent.Parameters

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        encoded = _EncodedTexts(texts)
        logits = self._logits(encoded, self._vectors(encoded))
        worst = np.maximum.reduceat(logits, encoded.window_bounds[:-1]).astype(
            np.float64
        )
        return np.where(np.diff(encoded.bounds) > 0, recurrent.sigmoid(worst), 0.0)

    def learn(
        self, texts: pa.Array, labels: np.ndarray, rate: float
    ) -> recurrent.Parameters:
        """Move the embeddings against the gradient of the log loss, and return the network's."""
        encoded = _EncodedTexts(texts)
        vectors = self._vectors(encoded)
        ranking = self._logits(encoded, vectors), batches.parent_indices(
            encoded.window_bounds
        )
        words = encoded.windows(np.lexsort(ranking)[encoded.window_bounds[1:] - 1])
        reading = self._read(vectors, words)
        errors = (recurrent.sigmoid(reading.logits) - labels) / len(labels)
        gradients, of_inputs = reading.gradients(errors.astype(np.float32))

        steps = rate * of_inputs.transpose(0, 2, 1)[words >= 0]
        words = words[words >= 0]
        grams, counts = encoded.grams_of(words)
        np.subtract.at(
            self.embeddings, encoded.word_rows[words], steps[:, :EMBEDDING_WIDTH]
        )
        gram_steps = steps[:, EMBEDDING_WIDTH:] * encoded.gram_weights[words]
        np.subtract.at(self.embeddings, grams, gram_steps.repeat(counts, axis=0))
        return gradients

    def _vectors(self, encoded: _EncodedTexts) -> np.ndarray:
        """The input for each distinct word, and a last row of zeros for no word."""
        grams = self.embeddings.take(encoded.gram_rows, axis=0)
        spelt = np.add.reduceat(grams, encoded.gram_bounds[:-1]) * encoded.gram_weights
        vectors = np.hstack([self.embeddings.take(encoded.word_rows, axis=0), spelt])
        return np.pad(vectors, ((0, 1), (0, 0)))

    def _logits(self, encoded: _EncodedTexts, vectors: np.ndarray) -> np.ndarray:
        passes = range(0, len(encoded.starts), WINDOWS_PER_PASS)
        windows = (
            encoded.windows(slice(first, first + WINDOWS_PER_PASS)) for first in passes
        )
        return np.concatenate([self._read(vectors, words).logits for words in windows])

    def _read(self, vectors: np.ndarray, words: np.ndarray) -> recurrent.ForwardPass:
        inputs = np.ascontiguousarray(vectors.take(words, axis=0).transpose(0, 2, 1))
        return recurrent.ForwardPass(self.network, inputs, words >= 0)


def train(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityClassifier:
    """Fit on documents that ``labels`` (doc_id, toxic) marks. Only their texts are inputs.

    Null labels and ids are ignored, and an id with both labels counts as toxic. The sample and the
    result do not depend on the order of the rows. Without any label, no text is predicted toxic.
    """
    marked = (
        labels.groupBy(corpus.doc_id())
        .agg(F.max(F.col("toxic") != 0).alias("label"))
        .dropna()
    )
    texts = docs.select(*corpus.key_columns(), corpus.doc_id(), corpus.text_bytes())
    sizes = texts.select(*DOC_KEY, "doc_id", F.length("body").alias("bytes")).distinct()
    labelled = corpus.store(sizes.join(marked, "doc_id"))

    toxic, harmless = (
        _sample_documents(labelled.filter(F.col("label") == v), training)
        for v in (True, False)
    )
    sample = (
        texts.join(F.broadcast(toxic.union(harmless)), DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in DOC_KEY])
    return fit(sample["body"].combine_chunks(), sample["label"].to_numpy(), training)


def score(docs: DataFrame, classifier: ToxicityClassifier) -> DataFrame:
    """Per input row: ``doc_id`` and a ``score`` from 0 to 1. A text without words scores 0."""
    shared = corpus.BroadcastModel(docs.sparkSession, classifier)

    def judge(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches.iter_slices(parts):
            scores = shared.value.probabilities(part["body"])
            yield pa.record_batch({"doc_id": part["doc_id"], "score": scores})

    texts = docs.select(corpus.doc_id(), corpus.text_bytes())
    return texts.mapInArrow(judge, "doc_id long, score double")


def fit(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> ToxicityClassifier:
    """Train on UTF-8 texts in memory, on batches that have as many of each label."""
    draw = np.random.default_rng(training.seed)
    network = recurrent.initialize_parameters(2 * EMBEDDING_WIDTH, HIDDEN_WIDTH, draw)
    network["output_bias"] -= 1
    embeddings = np.zeros((1 << TABLE_BITS, EMBEDDING_WIDTH), np.float32)
    embeddings[:, 0] = _initial_log_odds(texts, labels)
    classifier = ToxicityClassifier(embeddings, network)
    optimiser = recurrent.Adam(network)

    kinds = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    for step in range(training.steps if kinds else 0):
        batch = np.concatenate(
            [draw.choice(kind, training.batch_docs // 2) for kind in kinds]
        )
        fading = min(1, 2 - 2 * step / training.steps)
        rate = fading * training.embedding_rate
        gradients = classifier.learn(texts.take(batch), labels[batch], rate)
        optimiser.step(gradients, fading * training.rate)
    return classifier


def _sample_documents(labelled: DataFrame, training: TrainingConfig) -> DataFrame:
    """The documents with the lowest lots. Those that stand no chance are not even sorted."""
    lot = F.shiftrightunsigned(F.xxhash64(F.lit(training.seed), *DOC_KEY), 1) / 2.0**63
    chance = (2 * training.docs_per_label + 100) / max(labelled.count(), 1)
    before = F.sum("bytes").over(Window.orderBy(lot, *DOC_KEY)) - F.col("bytes")
    return (
        labelled.filter(lot <= chance)
        .orderBy(lot, *DOC_KEY)
        .limit(training.docs_per_label)
        .withColumn("before", before)
        .filter(F.col("before") < training.bytes_per_label)
        .select(*DOC_KEY, "label")
    )


def _embedding_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - TABLE_BITS).view(np.int64)


def _initial_log_odds(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """A starting value for each table row: how much more often toxic documents use it.

    From zeros, a network would sooner learn a few hundred documents by heart than find the words
    that they have in common.
    """
    uses = np.zeros((2, 1 << TABLE_BITS), np.float32)
    for part in batches.iter_slices(
        [pa.table({"body": texts, "label": labels})], 256 << 10
    ):
        encoded = _EncodedTexts(part["body"])
        label = part["label"].to_numpy().astype(int)
        text = batches.parent_indices(encoded.bounds) << TABLE_BITS
        grams, counts = encoded.grams_of(encoded.word)
        pairs = np.append(
            text + encoded.word_rows[encoded.word], text.repeat(counts) + grams
        )
        text, row = np.divmod(batches.distinct(pairs), 1 << TABLE_BITS)
        np.add.at(uses.ravel(), (label[text] << TABLE_BITS) + row, np.float32(1))

    shares = (uses.sum(axis=1, keepdims=True) + 1) / (uses.sum() + 2)
    expected = np.maximum(uses.sum(axis=0), 1) * shares
    surprise = (uses * np.log(np.maximum(uses, 1) / expected)).sum(axis=0)
    harmless, toxic = uses / shares + 1
    return np.where(
        surprise > MAX_LOG_ODDS, np.maximum(np.log(toxic / harmless), 0) / 4, 0
    )
