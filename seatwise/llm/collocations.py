"""Phrases whose words occur together far more often than their single frequencies suggest.

The corpus is a weighted de Bruijn graph for each language. Its nodes are word pairs; an edge is a sequence of
three words, leads from its first two words to its last two, and weighs as often as it occurs.

1. Every word occurrence gives one edge: itself and its next two words. Where a piece of text ends earlier, or a
   word follows that is too rare for any phrase, the edge stays open. Tasks add up equal edges before they send
   them off.
2. Counts of shorter phrases follow from the flow: a pair occurs as often as its edges, open ones included,
   and a word as often as its pairs. So the text is counted once, for the longest phrases only.
3. Pairs on an unbranched stretch of the graph always continue, or are always preceded, by the same word. They
   are merged into the edge, as are pairs of which one edge has at least a given share.
4. What is left is scored, and the texts of the best phrases are looked up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.bit_filter import broadcast_filter, maybe_in
from seatwise.llm.text_arrays import TextSlice, byte_codes, text_slices
from seatwise.session import materialize, ship_package

#: Edges that a task adds up at a time.
CHUNK_EDGES = 1 << 20
#: Bits of the filter of words that are frequent enough for a phrase (8 MB).
WORD_FILTER_BITS = 1 << 26
#: Into how many parts the pairs of one first word are dealt.
WORD_PARTS = 64

_CODES = byte_codes(11)
#: Every byte as the counting sees it: a to z for A to Z, a space between words, a line feed between pieces.
_SEEN = np.arange(256, dtype=np.uint8)
_SEEN[65:91] += 32
_SEEN[9] = 32
_SEEN[list(b".,;:!?\n\x0b\x0c\r")] = 10


class Tokens:
    """The words of a slice of text, and the two words that follow each within its piece (0: none)."""

    def __init__(self, part: TextSlice):
        self.data = _SEEN[part.data]
        words = TextSlice(part.rows, self.data, part.offsets).words(_CODES)
        self.starts, self.ends, self.bounds = words.starts, words.ends, words.bounds
        self.first = words.hashes | np.uint64(1)
        count = len(self.first)
        breaks = np.append(0, np.cumsum(self.data == 10))
        joined = np.zeros(count + 1, bool)
        joined[:max(0, count - 1)] = breaks[self.starts[1:]] == breaks[self.ends[:-1]]
        joined[self.bounds[self.bounds > 0] - 1] = False
        after = np.append(self.first, np.zeros(2, np.uint64))
        self.second = np.where(joined[:count], after[1:count + 1], np.uint64(0))
        self.third = np.where(joined[:count] & joined[1:], after[2:count + 2], np.uint64(0))
        langs = part.rows.column(part.rows.schema.get_field_index("lang")).cast(pa.string()).fill_null("und")
        coded = langs.dictionary_encode()
        self.langs = coded.dictionary.to_pylist()
        self.lang = np.repeat(coded.indices.to_numpy(), np.diff(self.bounds))


def _added_up(lang: str, edges: np.ndarray) -> pa.RecordBatch:
    """Equal edges (three rows of hashes) as one with their number, those of one first word together."""
    key = edges[0] & ~np.uint64(0xFFFFFFFFFF) | (edges[0] * np.uint64(3) + edges[1] * np.uint64(5)
                                                 + edges[2] * np.uint64(7)) >> np.uint64(24)
    edges = edges[:, np.argsort(key, kind="stable")]
    new = np.flatnonzero(np.append(True, (edges[:, 1:] != edges[:, :-1]).any(axis=0)))
    first, second, third = edges[:, new].view(np.int64)
    return pa.RecordBatch.from_pydict({
        "lang": pa.repeat(pa.scalar(lang), len(new)), "first": pa.array(first), "second": pa.array(second),
        "third": pa.array(third), "n": pa.array(np.diff(new, append=edges.shape[1]))})


def list_edges(batches: Iterator[pa.RecordBatch],
               edges_of: Callable[[Tokens], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The edges that ``edges_of`` makes of the texts, equal ones added up in large chunks.

    It returns the three words of an edge for each word; edges without a first word are left out.
    """
    held: defaultdict[str, list[np.ndarray]] = defaultdict(list)
    count = 0
    for part in text_slices(batches):
        tokens = Tokens(part)
        edges = edges_of(tokens)
        for i, lang in enumerate(tokens.langs):
            at = np.flatnonzero((tokens.lang == i) & (edges[0] != 0))
            if len(at):
                held[lang].append(edges[:, at])
                count += len(at)
        if count >= CHUNK_EDGES:
            yield from (_added_up(lang, np.concatenate(edges, axis=1)) for lang, edges in held.items())
            held.clear()
            count = 0
    yield from (_added_up(lang, np.concatenate(edges, axis=1)) for lang, edges in held.items())


_EDGES = "lang string, first long, second long, third long, n long"


def single_words(tokens: Tokens) -> np.ndarray:
    """Every word as an edge that stays open."""
    return np.stack([tokens.first, np.zeros_like(tokens.first), np.zeros_like(tokens.first)])


def phrase_counts(documents: DataFrame, all_words: DataFrame,
                  least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts of words, and of phrases of two and of three words that occur ``least`` times.

    Words are ``lang, first, n``, pairs ``lang, first, second, n, longest`` (the largest count of an edge from
    the pair on) and triples ``lang, first, second, third, n``, with 64-bit hashes for words. ``all_words``
    (``first``, ``n``) tell which words are too rare; they don't take part.
    """
    frequent = broadcast_filter(all_words.where(F.col("n") >= least), "first", WORD_FILTER_BITS)

    def frequent_edges(tokens: Tokens) -> np.ndarray:
        first, second, third = (np.where(maybe_in(frequent.value, words), words, np.uint64(0))
                                for words in (tokens.first, tokens.second, tokens.third))
        return np.stack([first, second, np.where(second != 0, third, np.uint64(0))])

    often = F.col("n") >= least
    pairs = (documents.select("text", "lang")
             .mapInArrow(lambda batches: list_edges(batches, frequent_edges), _EDGES)
             .repartition("lang", "first", "second")
             .groupBy("lang", "first", "second", "third").agg(F.sum("n").alias("n"))
             .groupBy("lang", "first", "second")
             .agg(F.sum("n").alias("n"),
                  F.collect_list(F.when(often & (F.col("third") != 0), F.struct("third", "n"))).alias("edges")))
    kept = materialize(
        pairs.groupBy("lang", "first", F.pmod(F.hash("second"), F.lit(WORD_PARTS)).alias("part"))
        .agg(F.sum("n").alias("n"), F.collect_list(
            F.when(often & (F.col("second") != 0), F.struct("second", "n", "edges"))).alias("pairs")))
    words = kept.groupBy("lang", "first").agg(F.sum("n").alias("n"))
    heavy = kept.select("lang", "first", F.explode("pairs").alias("pair")).select("lang", "first", "pair.*")
    return (words, heavy.select("lang", "first", "second", "n", F.array_max("edges.n").alias("longest")),
            heavy.select("lang", "first", "second", F.explode("edges").alias("edge"))
            .select("lang", "first", "second", "edge.third", "edge.n"))


def _score(left: str, right: str) -> Column:
    """``floor(1000000 * n * n / (left * right))`` in exact decimal arithmetic."""
    return F.expr(f"""1000000BD * cast(n as decimal(15,0)) * cast(n as decimal(15,0))
                      div (cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)))""")


def scored_phrases(words: DataFrame, pairs: DataFrame, triples: DataFrame, within_percent: int) -> DataFrame:
    """Score, and left and right count at the weakest cut, of all phrases not merged into longer ones."""
    before = triples.groupBy("lang", F.col("second").alias("first"), F.col("third").alias("second")).agg(
        F.max("n").alias("before"))
    last = words.toDF("lang", "last", "n_last")
    single = words.withColumnRenamed("n", "n_first")
    two = (pairs.join(before, ["lang", "first", "second"], "left")
           .where(F.coalesce(F.greatest("longest", "before") * 100 < F.col("n") * within_percent, F.lit(True)))
           .join(single, ["lang", "first"]).join(last.withColumnRenamed("last", "second"), ["lang", "second"])
           .select("lang", "first", "second", F.lit(0).cast("long").alias("third"), "n",
                   F.col("n_first").alias("l"), F.col("n_last").alias("r"), _score("n_first", "n_last").alias("score")))
    counts = pairs.select("lang", "first", "second", "n")
    cut = F.when(_score("n_first", "n_end") <= _score("n_start", "n_last"), F.struct(
        F.col("n_first").alias("l"), F.col("n_end").alias("r"), _score("n_first", "n_end").alias("score"))).otherwise(
        F.struct(F.col("n_start").alias("l"), F.col("n_last").alias("r"), _score("n_start", "n_last").alias("score")))
    three = (triples.join(counts.withColumnRenamed("n", "n_start"), ["lang", "first", "second"])
             .join(counts.toDF("lang", "second", "third", "n_end"), ["lang", "second", "third"])
             .join(single, ["lang", "first"]).join(last.withColumnRenamed("last", "third"), ["lang", "third"])
             .select("lang", "first", "second", "third", "n", cut.alias("cut"))
             .select("lang", "first", "second", "third", "n", "cut.*"))
    return two.unionByName(three)


def _phrase_texts(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """The words of phrases given by hashes: every task reports each phrase once at most."""
    key = F.expr("first ^ shiftleft(second, 1) ^ shiftleft(third, 2)")
    wanted = broadcast_filter(phrases.select(key.alias("key")), "key")

    def look_up(batches):
        told = set()
        for part in text_slices(batches):
            tokens = Tokens(part)
            two = tokens.first ^ (tokens.second << np.uint64(1))
            rows = []
            for size, third, key in ((2, np.zeros_like(two), two),
                                     (3, tokens.third, two ^ (tokens.third << np.uint64(2)))):
                held = (tokens.second if size == 2 else tokens.third) != 0
                at = np.flatnonzero(held & maybe_in(wanted.value, key))
                at = at[np.lexsort((tokens.lang[at], key[at]))]
                same = (key[at[1:]] == key[at[:-1]]) & (tokens.lang[at[1:]] == tokens.lang[at[:-1]])
                for i in at[np.append(True, ~same)[:len(at)]].tolist():
                    lang = tokens.langs[tokens.lang[i]]
                    hashes = (int(tokens.first[i]), int(tokens.second[i]), int(third[i]))
                    if (lang, hashes) not in told:
                        told.add((lang, hashes))
                        rows.append((lang, *hashes, b" ".join(
                            tokens.data[tokens.starts[j]:tokens.ends[j]].tobytes() for j in range(i, i + size))))
            lang, *hashes, phrase = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array(lang, pa.string())}
                | {name: pa.array(np.array(values, np.uint64).view(np.int64))
                   for name, values in zip(("first", "second", "third"), hashes, strict=True)}
                | {"phrase": pa.array(phrase, pa.binary()).cast(pa.string())})

    return (documents.select("text", "lang")
            .mapInArrow(look_up, "lang string, first long, second long, third long, phrase string")
            .groupBy("lang", "first", "second", "third").agg(F.first("phrase").alias("phrase")))


def collocations(documents: DataFrame, least: int = 10, within_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language (``text``, ``lang``).

    Words are separated by spaces and tabs, and phrases don't cross punctuation or line ends; A-Z count as a-z.
    A phrase must occur ``least`` times (``a``). Cut in two, its parts occur ``l`` and ``r`` times alone; its score
    is ``floor(1000000 * a * a / (l * r))`` at the cut where that is lowest. A phrase is left out if a longer one
    around it occurs at least ``within_percent`` as often and ``least`` times.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``; ties go
    to the more frequent phrase, then to the alphabet. A null text is empty and a null language ``und``. Every row
    counts, repeated ones too; other columns are ignored. No phrases give no rows.
    """
    ship_package(documents.sparkSession)
    all_words = materialize(documents.select("text", "lang")
                            .mapInArrow(lambda batches: list_edges(batches, single_words), _EDGES)
                            .groupBy("lang", "first").agg(F.sum("n").alias("n")))
    words, pairs, triples = phrase_counts(documents, all_words, least)
    phrases = materialize(scored_phrases(words, pairs, triples, within_percent))
    order = [F.col("score").desc(), F.col("n").desc()]
    in_part = Window.partitionBy("lang", F.pmod(F.hash("first", "second", "third"), F.lit(WORD_PARTS))).orderBy(*order)
    in_lang = Window.partitionBy("lang")
    best = materialize(phrases.withColumn("place", F.rank().over(in_part)).where(F.col("place") <= top)
                       .withColumn("place", F.rank().over(in_lang.orderBy(*order))).where(F.col("place") <= top)
                       .drop("place"))
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("all_words"))
    return (best.join(_phrase_texts(documents, best), ["lang", "first", "second", "third"])
            .withColumn("rank", F.row_number().over(in_lang.orderBy(*order, "phrase"))).where(F.col("rank") <= top)
            .join(totals, "lang")
            .select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("all_words").alias("n"), "score"))
