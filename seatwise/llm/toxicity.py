"""Toxicity scores from a support vector machine over gapped letter subsequences.

The kernel compares two words by the sequences of four letters that they share, gaps allowed but
discounted, so an insult is still recognised with letters inserted, left out, replaced by look-alike
digits or spaced apart. The edges of a word count as letters, so words of two or three letters have such
sequences as well. The machine is trained on a bounded number of words of labelled
texts, through its kernel values with a few landmark words (the Nyström approximation).

Since every landmark is a weighted bag of such sequences, the trained machine adds up to one weight
for each of them. Scoring therefore needs no kernel evaluations: it looks up the sequences of every
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.text_arrays import WHITE_SPACE, TextSlice, text_slices
from seatwise.session import materialize, ship_package

#: Labelled texts used for training: at most so many of each label, chosen by a hash of their id.
MAX_TEXTS = 6000
#: Example words of each class, and landmark words.
MAX_WORDS = 12000
LANDMARKS = 400
#: How often the clean words that look most toxic are added to the examples.
HARD_ROUNDS = 2
#: What one skipped letter costs, and the offsets of the second to fourth letter of a subsequence.
GAP_COST = 0.5
OFFSETS = ((1, 2, 3), (2, 3, 4), (1, 3, 4), (1, 2, 4))

_LETTERS = 32


def _letter_numbers() -> np.ndarray:
    """Letter numbers of bytes: a is 1; the bytes of other letters share 27 to 31; no letter is 0."""
    numbers = np.zeros(256, np.uint8)
    for letter in range(26):
        numbers[[65 + letter, 97 + letter]] = letter + 1
    for sign, letter in zip("01345$7@", "oieassta", strict=True):
        numbers[ord(sign)] = ord(letter) - 96
    numbers[128:192] = 27 + np.arange(64) % 32 % 5
    return numbers


_NUMBERS = _letter_numbers()


@dataclass
class LetterWords:
    """The letters of all words end to end, each between two edge marks; word ``i`` begins at ``starts[i]``."""

    letters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray

    def subsequences(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each set of offsets: where a subsequence begins, its number and its weight."""
        ends = np.repeat(self.starts + self.lengths, self.lengths)
        for offsets in OFFSETS:
            n = max(0, len(self.letters) - offsets[-1])
            at = np.flatnonzero(np.arange(offsets[-1], offsets[-1] + n) < ends[:n])
            key = self.letters[at].astype(np.int32)
            for offset in offsets:
                key = key * _LETTERS + self.letters[at + offset]
            yield at, key, GAP_COST ** (offsets[-1] - 3)

    def norms(self) -> np.ndarray:
        """A word's own kernel value by its length, with at least that of five letters or marks."""
        length = np.maximum(self.lengths, 5)
        return np.sqrt(sum(GAP_COST ** (2 * (last - 3)) * np.maximum(0, length - last)
                           for _, _, last in OFFSETS))

    def score(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each word's subsequences, over its norm."""
        if not len(self.starts):
            return np.zeros(0)
        total = np.zeros(len(self.letters))
        for at, key, worth in self.subsequences():
            total[at] += worth * weights[key]
        return np.add.reduceat(total, self.starts) / self.norms()


def letter_words(part: TextSlice) -> LetterWords:
    """Words between white space; neighbouring words of a single letter are joined to one."""
    data = part.data
    letters = _NUMBERS[data]
    edge = WHITE_SPACE[data]
    new = np.zeros(len(data) + 1, np.int32)
    new[:-1] = edge
    np.add.at(new, part.offsets[1:-1], 1)
    word = np.cumsum(new[:-1])
    at = np.flatnonzero(letters)
    letters, word = letters[at], word[at]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    lengths = np.diff(first, append=len(letters))
    texts = np.searchsorted(part.offsets, at[first], "right") - 1
    joined = np.zeros(len(first), bool)
    joined[1:] = (lengths[1:] == 1) & (lengths[:-1] == 1) & (texts[1:] == texts[:-1])
    first, texts = first[~joined], texts[~joined]
    lengths = np.diff(first, append=len(letters))
    # A zero, the mark of an edge, before and after every word.
    marked = np.zeros(len(letters) + 2 * len(first), np.uint8)
    marked[np.arange(len(letters)) + np.repeat(2 * np.arange(len(first)) + 1, lengths)] = letters
    return LetterWords(marked, first + 2 * np.arange(len(first)), lengths + 2, texts)


def _as_words(words: list[str]) -> LetterWords:
    batch = pa.RecordBatch.from_pydict({"text": pa.array(words, pa.string())})
    parts = [letter_words(part) for part in text_slices([batch], limit=1 << 40)]
    return parts[0]


@dataclass
class ToxicityModel:
    """One weight per letter subsequence; a text's score rises with its most toxic word."""

    weights: np.ndarray
    threshold: float = 0.0
    slope: float = 6.0

    def text_margins(self, part: TextSlice) -> np.ndarray:
        """The value of each text's most toxic word; minus infinity without words."""
        words = letter_words(part)
        worst = np.full(len(part.rows), -np.inf)
        np.maximum.at(worst, words.texts, words.score(self.weights))
        return worst

    def scores(self, margins: np.ndarray) -> np.ndarray:
        """Margins as scores from 0 to 1; texts without words score 0."""
        scores = 1 / (1 + np.exp(np.clip(self.slope * (self.threshold - margins), -500, 500)))
        return np.where(np.isneginf(margins), 0, scores)


def fit_words(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Train on example words, each class weighing the same; squared hinge loss, Newton steps.

    Without examples of both classes the model scores everything low.
    """
    if not toxic or not clean:
        return ToxicityModel(np.zeros(_LETTERS ** 4, np.float32), 1.0)
    examples = _as_words(toxic + clean)
    count = len(examples.starts)
    labels = np.where(examples.texts < len(toxic), 1.0, -1.0)
    if not (labels > 0).any() or not (labels < 0).any():
        return ToxicityModel(np.zeros(_LETTERS ** 4, np.float32), 1.0)
    rows = np.repeat(np.arange(count), examples.lengths)
    marks = np.concatenate([np.flatnonzero(labels > 0)[:LANDMARKS // 2],
                            np.flatnonzero(labels < 0)[:LANDMARKS // 2]])
    found = [(rows[at], key, worth) for at, key, worth in examples.subsequences()]
    is_mark = np.zeros(count, bool)
    is_mark[marks] = True
    keys = np.unique(np.concatenate([key[is_mark[row]] for row, key, _ in found]))

    def bags(start: int, stop: int) -> np.ndarray:
        """The discounted counts of the landmarks' subsequences in some examples."""
        out = np.zeros((stop - start) * len(keys), np.float32)
        for row, key, worth in found:
            low, high = np.searchsorted(row, [start, stop])
            place = np.minimum(np.searchsorted(keys, key[low:high]), len(keys) - 1)
            hit = keys[place] == key[low:high]
            np.add.at(out, (row[low:high][hit] - start) * len(keys) + place[hit], worth)
        return out.reshape(-1, len(keys)) / examples.norms()[start:stop, None].astype(np.float32)

    landmarks = np.vstack([bags(mark, mark + 1) for mark in marks])
    kernel = np.vstack([bags(start, min(count, start + 1000)) @ landmarks.T
                        for start in range(0, count, 1000)]).astype(float)
    values, vectors = np.linalg.eigh(kernel[marks])
    keep = values > 1e-3 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    points = np.hstack([kernel @ whiten, np.ones((count, 1))])
    cost = np.where(labels > 0, 1 / (labels > 0).sum(), 1 / (labels < 0).sum())
    ridge = np.full(points.shape[1], 1e-3)
    ridge[-1] = 1e-8
    plane = np.zeros(points.shape[1])
    for _ in range(25):
        active = labels * (points @ plane) < 1
        part = points[active] * cost[active, None]
        step = np.linalg.solve(part.T @ points[active] + np.diag(ridge), part.T @ labels[active])
        if np.allclose(step, plane, atol=1e-6):
            break
        plane = step
    weights = np.zeros(_LETTERS ** 4, np.float32)
    weights[keys] = landmarks.T @ (whiten @ plane[:-1])
    return ToxicityModel(weights, -float(plane[-1]))


def _calibrate(model: ToxicityModel, margins: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put the threshold where it separates the labelled texts best, both classes weighing the same."""
    order = np.argsort(margins)
    margins, toxic = margins[order], toxic[order] == 1
    if toxic.all() or not toxic.any() or margins[0] == margins[-1]:
        return replace(model, threshold=max(model.threshold, margins.max(initial=0) + 1))
    missed = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    raised = 1 - np.concatenate([[0], np.cumsum(~toxic)]) / (~toxic).sum()
    best = np.flatnonzero(missed + raised == (missed + raised).min())
    edges = np.concatenate([margins[:1] - 1, margins, margins[-1:] + 1])
    return replace(model, threshold=float((edges[best[0]] + edges[best[-1] + 1]) / 2))


def train_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of ``documents`` (``doc_id``, ``text``).

    At most ``MAX_TEXTS`` labelled texts of each class are read, chosen by a hash of their id. Their
    label belongs to the whole text, so the example words are found first: toxic ones occur in toxic
    texts much more often than chance would have it, the others are taken from clean texts. Places
    with the same word before count once, so copies of a text don't make its words look toxic.
    Null ids, labels and texts are skipped. Without texts of both classes every score is low.
    """
    ship_package(documents.sparkSession)
    known = (labels.where("doc_id is not null and toxic in (0, 1)")
             .select("doc_id", F.col("toxic").cast("int").alias("toxic"),
                     F.xxhash64("doc_id").alias("turn")))
    sample = (known.where("toxic = 1").orderBy("turn", "doc_id").limit(MAX_TEXTS)
              .union(known.where("toxic = 0").orderBy("turn", "doc_id").limit(MAX_TEXTS)))
    texts = materialize(documents.select("doc_id", "text").where("text is not null")
                        .join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id"))
    places = F.expr("transform(words, (word, i) -> struct(word, xxhash64(get(words, i - 1)) as before))")
    words = materialize(
        texts.select("toxic", F.split(F.lower("text"), r"\s+").alias("words"))
        .select("toxic", F.explode(places).alias("place")).select("toxic", "place.*")
        .where("length(word) between 2 and 40").distinct().groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    share = texts.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return fit_words([], [])
    least = max(3, np.log(words.count() + 1) / -np.log(share))
    toxic = (words.where((F.col("bad") >= float(least)) & F.expr("bad > 0.95 * n"))
             .orderBy(F.desc("bad"), "word").limit(MAX_WORDS))
    clean = words.where("bad <= 0.7 * n").orderBy(F.xxhash64("word"), "word").limit(MAX_WORDS)
    toxic, clean = [row.word for row in toxic.collect()], [row.word for row in clean.collect()]
    model = fit_words(toxic, clean)
    if not toxic or not clean:
        return model
    for _ in range(HARD_ROUNDS):
        others = words.where("bad <= 0.7 * n").select(F.lit(0).alias("doc_id"), F.col("word").alias("text"))
        hard = (_margins(others, model, "text").where("margin is not null")
                .orderBy(F.desc("margin"), "text").limit(MAX_WORDS // 4))
        clean = list(dict.fromkeys([row.text for row in hard.collect()] + clean))
        model = fit_words(toxic, clean)
    margins = (_margins(texts, model).join(F.broadcast(sample), "doc_id")
               .where("margin is not null").select("margin", "toxic").toPandas())
    return _calibrate(model, margins["margin"].to_numpy(), margins["toxic"].to_numpy())


def _margins(documents: DataFrame, model: ToxicityModel, *kept: str) -> DataFrame:
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for part in text_slices(batches):
            margins = shared.value.text_margins(part)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.rows.column(0), **{name: part.rows.column(name) for name in kept},
                "margin": pa.array(margins, mask=np.isneginf(margins)),
                "score": pa.array(shared.value.scores(margins))})

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(judge, ", ".join(["doc_id long", *(f"{name} string" for name in kept),
                                          "margin double, score double"])))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from the most toxic word of its text.

    Null, empty and letterless texts score 0. Repeated rows are scored alike; other columns are
    ignored.
    """
    return _margins(documents, model).select("doc_id", "score")


def drop_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose text scores below ``limit``."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for part in text_slices(batches):
            yield part.rows.filter(pa.array(shared.value.scores(shared.value.text_margins(part)) < limit))

    return documents.mapInArrow(keep, documents.schema)
