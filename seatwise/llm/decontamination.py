"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts are reduced to templates: numbers, units and names give way to typed placeholders. Windows of a
few template words are joined by hash between benchmark items and documents. The names are then
compared: a question asked about others replaces each name by one other name throughout, and a match
without such consistency is dropped. Numbers and units are free, since two of them are often equal by
chance.

A capitalised word that opens a sentence may be a name or not, and a name may have several words. Each
text is therefore read twice: word by word with such openers as plain words, and with openers as names
and neighbouring name words as one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.llm.bit_filter import broadcast_filter, maybe_in
from seatwise.llm.text_arrays import TextSlice, byte_codes, mix, sequence_hashes, span_hashes, text_slices
from seatwise.session import materialize, ship_package

#: Template words per window, and how many of them must be plain words.
WINDOW, LEAST_PLAIN = 8, 4
#: A document holds an item if matching windows cover this share of the item's words.
LEAST_COVER = 0.5
#: Matching windows belong together if words put in or left out between them move them by no more words.
NEAR = 8

UNITS = ("mm cm m km inch inches ft feet yard yards mile miles mg g kg lb lbs pound pounds ounce ounces ton "
         "tons ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours "
         "day days week weeks month months year years km/h mph dollar dollars cent cents euro euros percent "
         "degree degrees").split()

_CODES = byte_codes(1, lower=True)
_NUMBER, _UNIT, _NAME = mix(np.array([101, 102, 103], np.uint64))
_LETTER_OR_DIGIT = np.zeros(256, bool)
_LETTER_OR_DIGIT[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_NUMBER_SIGN = _DIGIT.copy()
_NUMBER_SIGN[[ord(sign) for sign in ".,:/-"]] = True
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(sign) for sign in ".!?:;\"'()"]] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    ends = np.cumsum([len(unit) + 1 for unit in UNITS]) - 1
    return np.sort(span_hashes(data, ends - [len(unit) for unit in UNITS], ends, _CODES))


_UNITS = _unit_hashes()


#: Bits of a placeholder's value: set for every placeholder; set for those that are surely names.
_FILLED, _SURE = np.uint64(1), np.uint64(2)


@dataclass
class Template:
    """One reading of some texts as template words, end to end.

    ``values`` has what stood in each placeholder and 0 for plain words. Template word ``i`` stands for
    the words ``places[i]`` to ``places[i + 1]``; ``own`` marks those that only this reading has. Text
    ``i`` has template words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    values: np.ndarray
    places: np.ndarray
    own: np.ndarray
    bounds: np.ndarray


def templates(part: TextSlice) -> list[Template]:
    """Both readings of all texts: word by word, and with sentence openers and long names as names."""
    data, words = part.data, part.words(_CODES)
    solid = _LETTER_OR_DIGIT[data]
    place = np.arange(len(data))
    following = np.minimum.accumulate(np.where(solid, place, len(data))[::-1])[::-1]
    preceding = np.maximum.accumulate(np.where(solid, place, -1))
    starts, ends = following[words.starts], preceding[words.ends - 1] + 1
    kept = starts < ends
    starts, ends, begins, raw = starts[kept], ends[kept], words.starts[kept], words.ends[kept]
    bounds = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    hashes = span_hashes(data, starts, ends, _CODES)
    if not len(hashes):
        return []

    def count(mask: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask[data])])
        return sums[end] - sums[start]

    number = (count(_NUMBER_SIGN, starts, ends) == ends - starts) & (count(_DIGIT, starts, ends) > 0)
    unit = _UNITS[np.minimum(np.searchsorted(_UNITS, hashes), len(_UNITS) - 1)] == hashes
    first = data[starts]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second < 0x9F)
    opens = np.ones(len(starts), bool)
    newline = np.concatenate([[0], np.cumsum(data == 10)])
    opens[1:] = _SENTENCE_END[data[raw[:-1] - 1]] | (newline[starts[1:]] > newline[raw[:-1]])
    opens[bounds[:-1][bounds[:-1] < len(opens)]] = True
    name = capital & ~opens & ~number & ~unit
    filled = hashes & ~(_FILLED | _SURE) | _FILLED
    order = np.arange(len(hashes) + 1)
    opener = capital & opens & ~number & ~unit
    either = name | opener
    joined = np.zeros(len(hashes), bool)
    joined[1:] = either[:-1] & name[1:] & (ends[:-1] == raw[:-1]) & (starts[1:] == begins[1:])
    # A window may begin or end inside a long name, whose parts are therefore not compared one by one.
    part_of_long = joined & np.append(False, name[:-1])
    part_of_long[:-1] |= part_of_long[1:] & name[:-1]
    single = Template(np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], hashes),
                      np.where(name & ~part_of_long, filled | _SURE,
                               np.where(number | unit | name, filled, np.uint64(0))),
                      order, np.ones(len(hashes), bool), bounds)

    heads = np.flatnonzero(~joined)
    places = np.append(heads, len(hashes))
    sizes = np.diff(places)
    rank = (order[:-1] - np.repeat(heads, sizes)).astype(np.uint64)
    whole = np.add.reduceat(hashes * (np.uint64(2) * rank + np.uint64(1)), heads)
    whole = whole & ~(_FILLED | _SURE) | _FILLED
    return [single, Template(
        np.where(either[heads], _NAME, single.hashes[heads]),
        np.where(name[heads], whole | _SURE, np.where(opener[heads], whole, single.values[heads])),
        places, opener[heads] | (sizes > 1), np.searchsorted(heads, bounds))]


_SCHEMA = "id long, place int, stop int, words int, window long, slots array<long>"


def _windows(table: DataFrame, shared=None) -> DataFrame:
    """All template windows of a table (``id``, ``text``), or those that a filter lets through."""
    def rows(part: TextSlice, read: Template) -> pa.RecordBatch:
        windows = sequence_hashes(read.hashes, WINDOW)
        at = np.arange(len(windows))
        plain = np.concatenate([[0], np.cumsum(read.values == 0)])
        own = np.concatenate([[0], np.cumsum(read.own)])
        text = np.searchsorted(read.bounds, at, "right") - 1
        fits = ((at + WINDOW <= read.bounds[text + 1]) & (plain[at + WINDOW] - plain[at] >= LEAST_PLAIN)
                & (own[at + WINDOW] > own[at]))
        if shared is not None:
            fits &= maybe_in(shared.value, windows)
        at, text = at[fits], text[fits]
        slots = read.values[at[:, None] + np.arange(WINDOW)].view(np.int64)
        first = read.places[read.bounds]
        return pa.RecordBatch.from_pydict({
            "id": part.rows.column(0).take(pa.array(text)),
            "place": pa.array((read.places[at] - first[text]).astype(np.int32)),
            "stop": pa.array((read.places[at + WINDOW] - first[text]).astype(np.int32)),
            "words": pa.array(np.diff(first)[text].astype(np.int32)),
            "window": pa.array(windows[at].view(np.int64)),
            "slots": pa.ListArray.from_arrays(
                pa.array(np.arange(0, slots.size + 1, WINDOW, dtype=np.int32)), pa.array(slots.ravel()))})

    def cut(batches):
        for part in text_slices(batches):
            for read in templates(part):
                yield rows(part, read)

    return table.mapInArrow(cut, _SCHEMA)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds, literally or with other values.

    Takes ``doc_id``, ``text`` and ``item_id``, ``text``. Returns ``doc_id``, ``item_id``, ``cover``
    (the share of the item's words in matching windows) and ``literal`` (no value was changed). Items
    of fewer than eight words are too short to be told from chance and match nothing, and neither do
    null or empty texts. Repeated rows give one result; other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = materialize(_windows(benchmark.select(F.col("item_id").cast("long").alias("id"), "text")
                                 .where("id is not null").distinct()))
    known = broadcast_filter(items, "window")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").where("id is not null")
    found = _windows(texts, known)
    slots = F.filter(F.arrays_zip(F.col("b.slots").alias("asked"), F.col("d.slots").alias("found")),
                     lambda slot: slot["asked"] != 0)
    matches = (found.alias("d").join(items.alias("b"), "window")
               .select(F.col("d.id").alias("doc_id"), F.col("b.id").alias("item_id"),
                       (F.col("d.place") - F.col("b.place")).alias("shift"),
                       F.struct("b.place", "b.stop").alias("span"), F.col("b.words").alias("words"),
                       slots.alias("slots"))
               .withColumn("names", F.expr(f"filter(slots, slot -> slot.asked & slot.found & {_SURE} <> 0)"))
               .withColumn("literal", F.expr(f"forall(slots, slot -> slot.asked | {_SURE} = slot.found | {_SURE})")))
    covered = ("aggregate(array_sort(spans), struct(0 as total, 0 as last), (sum, span) -> struct("
               "sum.total + greatest(0, span.stop - greatest(span.place, sum.last)) as total, "
               "greatest(span.stop, sum.last) as last)).total / words")
    consistent = ("size(array_distinct(names.asked)) = size(names) and "
                  "size(array_distinct(names.found)) = size(names)")
    runs = (matches.groupBy("doc_id", "item_id", "shift")
            .agg(F.collect_set("span").alias("spans"), F.first("words").alias("words"),
                 F.array_distinct(F.flatten(F.collect_set("names"))).alias("names"),
                 F.bool_and("literal").alias("literal"))
            .where(consistent).withColumn("cover", F.expr(covered)))
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    apart = F.col("shift") - F.lag("shift").over(by_shift) > NEAR
    # Runs whose names contradict each other are no single question; the best of them still counts.
    return (runs.withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
            .withColumn("group", F.sum("apart").over(by_shift))
            .groupBy("doc_id", "item_id", "group")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"), F.first("words").alias("words"),
                 F.array_distinct(F.flatten(F.collect_list("names"))).alias("names"),
                 F.bool_and("literal").alias("literal"), F.max(F.struct("cover", "literal")).alias("best"))
            .select("doc_id", "item_id", F.expr(
                f"if({consistent}, struct({covered} as cover, if(best.cover >= {LEAST_COVER}, best.literal, literal) "
                "as literal), best)").alias("best"))
            .groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", "best.cover", "best.literal")
            .where(F.col("cover") >= LEAST_COVER))
