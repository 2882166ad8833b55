"""Remove every word that lies in a long word sequence which the corpus holds more than once.

Texts are factored against each other, as in relative Lempel-Ziv parsing, in stretches that some other place
of the corpus has as well:

1. Every window of 35 words has an anchor: of its 12-word sequences, the one with the smallest hash. Equal
   windows have equal anchors. The windows around one anchor are a block, and the blocks of all documents
   with equal anchors meet in one task. Anchors that occur once are left out before.
2. There, an index of all windows gives each one another place that holds the same words. A factor grows
   word by word as long as that place goes on with the same words. At its end, the next window is looked up
   anew, so that no repeated window across the end of a factor is missed.
3. The factors of a document, 35 words long at least, are merged and their words removed.

Windows are compared by two 64-bit hashes, of the window and of its anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.bit_filter import broadcast_filter, maybe_in
from seatwise.llm.text_arrays import (
    TextSlice, Words, byte_codes, int64_lists, mix, text_slices)
from seatwise.session import materialize, ship_package

#: Words of an anchor.
ANCHOR_WORDS = 12
#: Bits of the filter of repeated anchors (16 MB).
ANCHOR_FILTER_BITS = 1 << 27
#: Blocks indexed at a time, and from how many blocks on an anchor's windows are dealt out over the cluster.
BATCH_BLOCKS = 30000
COMMON_ANCHOR = 5000

_CODES = byte_codes(12)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive values, put together from halves of the width."""
    if width == 1 or len(hashes) < width:
        return hashes[:max(0, len(hashes) - width + 1)]
    half = window_hashes(hashes, width // 2)
    count = len(hashes) - width + 1
    pair = mix(half[:count] * np.uint64(0x9E3779B97F4A7C15) + half[width // 2:width // 2 + count])
    if width % 2 == 0:
        return pair
    return mix(pair * np.uint64(0x9E3779B97F4A7C15) + hashes[width - 1:])


def blocks(words: Words, width: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Anchor, text, first and last window start of every block, and the hashes of all windows."""
    grams = window_hashes(words.hashes, anchor_words)
    windows = window_hashes(words.hashes, width)
    if not len(windows):
        return tuple(np.zeros(0, kind) for kind in (np.uint64, int, int, int, np.uint64))
    low = np.uint64(0xFFFFFFFF)
    least = grams & ~low | (low - np.arange(len(grams), dtype=np.uint64))
    covered, span = 1, width - anchor_words + 1
    while covered < span:
        step = min(covered, span - covered)
        least = np.minimum(least[:len(least) - step], least[step:])
        covered += step
    chosen = (low - (least & low)).astype(np.int64)
    starts = np.arange(len(windows))
    text = np.searchsorted(words.bounds, starts, "right") - 1
    fits = starts + width <= words.bounds[text + 1]
    starts, chosen, text = starts[fits], chosen[fits], text[fits]
    new = (np.diff(chosen, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(chosen))[:len(first)] - 1
    return grams[chosen[first]], text[first], starts[first], starts[last], windows


def factors(anchor: np.ndarray, windows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of every factor of some blocks.

    Block ``i`` has the anchor ``anchor[i]`` and the windows ``bounds[i]`` to ``bounds[i + 1]``.
    """
    count = len(windows)
    block = np.repeat(np.arange(len(anchor)), np.diff(bounds))
    order = np.argsort(mix(windows + anchor[block]), kind="stable")
    same = (windows[order[1:]] == windows[order[:-1]]) & (anchor[block[order[1:]]] == anchor[block[order[:-1]]])
    source = np.full(count, -1)
    source[order[1:][same]] = order[:-1][same]
    source[order[:-1][same]] = order[1:][same]
    found = source >= 0
    goes_on = found[1:] & found[:-1] & (source[1:] == source[:-1] + 1) & (block[1:] == block[:-1])
    first = np.flatnonzero(found & ~np.append(False, goes_on)[:count])
    last = np.flatnonzero(found & ~np.append(goes_on, False)[:count])
    return first, last


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, in tables that split no anchor."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BATCH_BLOCKS:
            table = pa.Table.from_batches(held)
            anchor = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), rows - cut
    if rows:
        yield pa.Table.from_batches(held)


_SPANS = "doc_id long, version long, start long, end long"


def repeated_spans(texts: DataFrame, width: int, anchor_words: int = ANCHOR_WORDS,
                   common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """All factors of the texts: arrays of word ``spans`` (``start``, ``end``) with ``doc_id`` and ``version``.

    ``texts`` has the columns ``text``, ``doc_id`` and ``version``. A text may have several rows, and its
    spans may overlap.
    """
    anchor_words = min(anchor_words, width)

    def list_anchors(batches):
        for part in text_slices(batches):
            found = blocks(part.words(_CODES), width, anchor_words)[0]
            yield pa.RecordBatch.from_pydict({"anchor": pa.array(found.view(np.int64))})

    counts = materialize(texts.select("text").mapInArrow(list_anchors, "anchor long").groupBy("anchor")
                         .agg(F.count("*").alias("n")).where("n > 1"))
    repeated = broadcast_filter(counts, "anchor", ANCHOR_FILTER_BITS)
    common = broadcast_filter(counts.where(F.col("n") > common_anchor), "anchor")

    def cut(batches, is_common: bool):
        for part in text_slices(batches):
            words = part.words(_CODES)
            anchor, text, first, last, windows = blocks(words, width, anchor_words)
            keep = maybe_in(repeated.value, anchor) & (maybe_in(common.value, anchor) == is_common)
            anchor, text, first, last = (x[keep] for x in (anchor, text, first, last))
            rows = pa.array(text)
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.array(anchor.view(np.int64)), "doc_id": part.rows.column(1).take(rows),
                "version": part.rows.column(2).take(rows), "start": pa.array(first - words.bounds[text]),
                "windows": int64_lists([windows[a:b + 1] for a, b in zip(first, last, strict=True)])})

    def factor(batches):
        for table in _whole_groups(batches):
            table = table.combine_chunks()
            lists = table.column("windows").combine_chunks()
            lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
            bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            first, last = factors(table.column("anchor").to_numpy().view(np.uint64),
                                  lists.flatten().to_numpy().view(np.uint64), bounds)
            block = np.searchsorted(bounds, first, "right") - 1
            base = table.column("start").to_numpy()[block] - bounds[block]
            rows = pa.array(block)
            for batch in pa.table({"doc_id": table.column("doc_id").take(rows),
                                   "version": table.column("version").take(rows),
                                   "start": pa.array(base + first),
                                   "end": pa.array(base + last + width)}).to_batches():
                yield batch

    kind = "anchor long, doc_id long, version long, start long, windows array<long>"
    found = (texts.mapInArrow(lambda batches: cut(batches, False), kind)
             .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(factor, _SPANS)
             .select("doc_id", "version", F.array(F.struct("start", "end")).alias("spans")))
    if counts.where(F.col("n") > common_anchor).isEmpty():
        return found
    return found.union(_common_spans(materialize(texts.mapInArrow(lambda batches: cut(batches, True), kind)), width))


def _common_spans(occurrences: DataFrame, width: int) -> DataFrame:
    """The factors of blocks around very common anchors, found by counting over the whole cluster.

    Equal blocks are counted first and judged once, however many documents have them. A document that
    repeats a block, as periodic texts do, takes part with one row.
    """
    blocks_of = (occurrences.groupBy("anchor", "windows", "doc_id", "version")
                 .agg(F.collect_list("start").alias("starts")))
    windows = (blocks_of.groupBy("anchor", "windows").agg(F.sum(F.size("starts")).alias("n"))
               .select("anchor", "windows", "n", F.posexplode("windows").alias("i", "window")))
    several = windows.groupBy("anchor", "window").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    judged = (windows.join(several, ["anchor", "window"])
              .groupBy("anchor", "windows").agg(F.sort_array(F.collect_set("i")).alias("at"))
              .select("anchor", "windows", F.arrays_zip(
                  F.filter("at", lambda i: ~F.array_contains("at", i - 1)).alias("first"),
                  F.filter("at", lambda i: ~F.array_contains("at", i + 1)).alias("last")).alias("factors")))
    spans = F.flatten(F.transform("starts", lambda start: F.transform("factors", lambda factor: F.struct(
        (start + factor["first"]).alias("start"), (start + factor["last"] + width).alias("end")))))
    return blocks_of.join(judged, ["anchor", "windows"]).select("doc_id", "version", spans.alias("spans"))


def _kept_text(part: TextSlice, words: Words, row: int, gone: pa.Scalar) -> tuple[int, int, bytes]:
    """Number of words and of removed words of a text, and its kept words joined by single spaces."""
    a, b = words.bounds[row], words.bounds[row + 1]
    starts, ends = words.starts[a:b], words.ends[a:b]
    kept = np.ones(b - a, bool)
    if gone.is_valid:
        change = np.zeros(b - a + 1, np.int64)
        np.add.at(change, gone.values.field("start").to_numpy(), 1)
        np.add.at(change, gone.values.field("end").to_numpy(), -1)
        kept = np.cumsum(change)[:-1] == 0
        starts, ends = starts[kept], ends[kept]
    if not len(starts):
        return int(b - a), int(b - a), b""
    sizes = ends - starts + 1
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    joined = part.data[np.minimum(at, len(part.data) - 1)]
    joined[np.cumsum(sizes) - 1] = 32
    return int(b - a), int(b - a - len(starts)), joined[:-1].tobytes()


def remove_copied_words(documents: DataFrame, width: int = 35, anchor_words: int = ANCHOR_WORDS,
                        common_anchor: int = COMMON_ANCHOR, with_text: bool = True) -> DataFrame:
    """What is left of every document (``doc_id``, ``text``) without word sequences found elsewhere too.

    A word goes if ``width`` consecutive words around it also start at any other place, in the same or another
    document; so every copy goes, the first one too. Words are what white space separates, compared as they are.
    Sequences are judged on the input. Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the other words
    joined by single spaces; null unless ``with_text``) and ``kept_sha256``.

    A null text has no words. Every row counts, so a document that is there twice is a copy of itself.
    Other columns are ignored. The windows of an anchor with more than ``common_anchor`` occurrences are
    counted over the whole cluster instead of in one task; the result is the same.
    """
    ship_package(documents.sparkSession)
    texts = documents.select("text", F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"))
    spans = (repeated_spans(texts, width, anchor_words, common_anchor)
             .groupBy("doc_id", "version").agg(F.flatten(F.collect_list("spans")).alias("gone"))
             .toDF("of_doc", "of_version", "gone"))

    def keep(batches):
        for part in text_slices(batches):
            words = part.words(_CODES)
            rows = [_kept_text(part, words, i, gone) for i, gone in enumerate(part.rows.column(2))]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.rows.column(1), "n_words": pa.array([row[0] for row in rows], pa.int64()),
                "n_removed": pa.array([row[1] for row in rows], pa.int64()),
                "kept": pa.array([row[2] if with_text else None for row in rows], pa.binary()).cast(pa.string()),
                "kept_sha256": pa.array([hashlib.sha256(row[2]).hexdigest() for row in rows], pa.string())})

    match = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("version") == F.col("of_version"))
    return (texts.join(spans, match, "left").select("text", "doc_id", "gone")
            .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string"))
