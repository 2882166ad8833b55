"""Score documents by masked pseudo-likelihood: how well every word is predicted from both sides.

A small window network sees the two words before and the two words after a place and predicts the
word in between. A word is spelled as four code digits, taken from its hash; each digit is predicted
from the context and from the digits before it, so a million words need only a few dozen outputs.
The network starts at the frequencies of the words in the whole corpus and learns what the context
changes. Context words are looked up by their hash in a table of embeddings for each place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.text_arrays import TextSlice, byte_codes, text_slices
from seatwise.llm.vector_sums import vector_sum
from seatwise.session import ship_package

#: Values and number of the code digits; words with the same code count as one.
DIGIT_BITS, DIGITS = 5, 4
VALUES = 1 << DIGIT_BITS
CODES = VALUES ** DIGITS
HIDDEN = 32
#: Places of the context words relative to the predicted word.
WINDOW = (-2, -1, 1, 2)
#: Embeddings of context words at each place of the window; rare words may share one.
ROWS = 8192
#: The places of every document are dealt out at random over the rounds, so that each is learned from once.
ROUNDS = 2
BATCH, LEARNING_RATE = 256, 0.1
#: Share of the corpus frequencies in a prediction, which bounds what an unforeseen word costs.
FREQUENCY_SHARE = 0.1

#: One more embedding stands for places beyond the edges of a text.
_EDGE = len(WINDOW) * ROWS
_SHAPES = ((_EDGE + 1, HIDDEN), (HIDDEN,), (HIDDEN, DIGITS * VALUES))
_SIZES = [int(np.prod(shape)) for shape in _SHAPES]
#: Sums the outputs of each digit in one matrix product.
_BLOCKS = np.repeat(np.eye(DIGITS, dtype=np.float32), VALUES, axis=0)


@dataclass
class WindowModel:
    """Log shares of each digit after the digits before it, and the network's weights."""

    shares: list[np.ndarray]
    weights: np.ndarray

    def layers(self) -> list[np.ndarray]:
        """Views of the weights: context embeddings, hidden bias and output matrix."""
        return [part.reshape(shape) for part, shape in
                zip(np.split(self.weights, np.cumsum(_SIZES)[:-1]), _SHAPES, strict=True)]

    def hidden(self, context: np.ndarray) -> np.ndarray:
        embed, bias, _ = self.layers()
        total = embed.take(context[:, 0], axis=0)
        for i in range(1, len(WINDOW)):
            total += embed.take(context[:, i], axis=0)
        total += bias
        return np.tanh(total, out=total)

    def outputs(self, hidden: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unscaled chances of all values of the digits and their sum for each digit; where the true
        values lie in the flat chances, one row for each digit; and the true words' log frequencies."""
        chances = hidden @ self.layers()[2]
        np.clip(chances, -20, 20, out=chances)
        rows = np.arange(len(codes))
        true = np.empty((DIGITS, len(codes)), np.int64)
        frequency = np.zeros(len(codes), np.float32)
        for digit, shares in enumerate(self.shares):
            upto = codes >> DIGIT_BITS * (DIGITS - 1 - digit)
            chances[:, digit * VALUES:(digit + 1) * VALUES] += shares.take(upto >> DIGIT_BITS, axis=0)
            frequency += shares.reshape(-1).take(upto)
            true[digit] = rows * (DIGITS * VALUES) + digit * VALUES + (upto & (VALUES - 1))
        np.exp(chances, out=chances)
        return chances, chances @ _BLOCKS, true, frequency

    def log_likelihood(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The sum of log probabilities of each text's words, and their number."""
        codes, context, bounds = read_words(part)
        each = np.zeros(len(codes))
        for start in range(0, len(codes), 1024):
            place = slice(start, start + 1024)
            chances, sums, true, frequency = self.outputs(self.hidden(context[place]), codes[place])
            chosen = np.full(len(frequency), 1 - FREQUENCY_SHARE)
            for digit in range(DIGITS):
                chosen *= chances.reshape(-1).take(true[digit]) / sums[:, digit]
            each[place] = np.log(chosen + FREQUENCY_SHARE * np.exp(frequency))
        sums = np.concatenate([[0], np.cumsum(each)])
        return sums[bounds[1:]] - sums[bounds[:-1]], np.diff(bounds)


def _codes(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CODES - 1)).astype(np.int64)


def read_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, the embedding rows of their contexts, and the texts' bounds."""
    words = part.words(byte_codes(1, lower=True))
    count = len(words.hashes)
    text = np.full(count + 4, -1)
    text[2:-2] = np.repeat(np.arange(len(part.rows)), np.diff(words.bounds))
    rows = np.zeros(count + 4, np.int64)
    rows[2:-2] = (words.hashes >> np.uint64(40)).astype(np.int64) & (ROWS - 1)
    context = np.empty((count, len(WINDOW)), np.int64)
    for i, at in enumerate(WINDOW):
        near = slice(2 + at, 2 + at + count)
        context[:, i] = np.where(text[near] == text[2:-2], rows[near] + i * ROWS, _EDGE)
    return _codes(words.hashes), context, words.bounds


def _train(model: WindowModel, batches, turn: int) -> tuple[np.ndarray, int]:
    """Learn from this round's places of some documents by gradient descent; returns the weights and the
    number of places."""
    model = WindowModel(model.shares, model.weights.copy())
    embed, bias, matrix = model.layers()
    flat, lanes = embed.reshape(-1), np.arange(HIDDEN)
    seen = 0
    for part in text_slices(batches):
        codes, context, _ = read_words(part)
        places = np.random.default_rng(0).permutation(len(codes))[turn::ROUNDS]
        for start in range(0, len(places), BATCH):
            place = places[start:start + BATCH]
            near = context[place]
            hidden = model.hidden(near)
            error, sums, true, _ = model.outputs(hidden, codes[place])
            error *= (1 / sums) @ _BLOCKS.T
            error.reshape(-1)[true.ravel()] -= 1
            error *= np.float32(LEARNING_RATE / np.sqrt(len(place)))
            back = (error @ matrix.T) * (1 - hidden ** 2)
            matrix -= hidden.T @ error
            bias -= back.sum(axis=0)
            np.subtract.at(flat, (near.reshape(-1, 1) * HIDDEN + lanes).ravel(), np.repeat(back, len(WINDOW), axis=0).ravel())
            seen += len(place)
    return model.weights, seen


def _digit_shares(counts: np.ndarray) -> list[np.ndarray]:
    """For each digit, the log share of its values among the words that begin with the same digits."""
    shares = []
    for digit in range(DIGITS):
        sums = (counts + 0.01).reshape(VALUES ** (digit + 1), -1).sum(axis=1).reshape(-1, VALUES)
        shares.append(np.log(sums / sums.sum(axis=1, keepdims=True)).astype(np.float32))
    return shares


def train_language_model(documents: DataFrame) -> WindowModel:
    """Learn word counts and the network from all documents (``text``).

    Word counts cover every word of every text. In each round, every task trains the network on places
    spread over all of its documents, and the results are averaged by the number of places. Together
    the rounds cover every place of every text, while tables and network keep their size. Null and empty texts add nothing.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("text")

    def count(batches):
        counts = np.zeros(CODES)
        letters = byte_codes(1, lower=True)
        for part in text_slices(batches):
            np.add.at(counts, _codes(part.words(letters).hashes), 1.0)
        return counts

    shares = _digit_shares(vector_sum(texts, count, CODES))
    start = np.random.default_rng(0).normal(0, 0.1, sum(_SIZES)).astype(np.float32)
    start[-_SIZES[-1]:] = 0
    model = WindowModel(shares, start)
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def learn(batches, turn=turn, shared=shared):
            weights, seen = _train(shared.value, batches, turn)
            return np.append(weights.astype(np.float64) * seen, seen)

        total = vector_sum(texts, learn, len(start) + 1)
        if total[-1]:
            model = WindowModel(shares, (total[:-1] / total[-1]).astype(np.float32))
    return model


def score_documents(documents: DataFrame, model: WindowModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (summed) and ``mean_log_likelihood`` per word.

    A text without words, empty or null, has a sum of 0 and a null mean. Repeated rows are scored
    one by one; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for part in text_slices(batches):
            sums, words = shared.value.log_likelihood(part)
            yield pa.RecordBatch.from_pydict({"doc_id": part.rows.column(0), "n_words": pa.array(words),
                                              "log_likelihood": pa.array(sums)})

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, n_words long, log_likelihood double")
            .withColumn("mean_log_likelihood",
                        F.expr("if(n_words > 0, log_likelihood / n_words, null)")))
