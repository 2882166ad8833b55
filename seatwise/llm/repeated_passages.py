"""Remove every byte of a corpus that lies in a long string which also starts earlier.

Texts are compared as bytes, in strings of a fixed length (100 by default) that never cross documents.

1. Every such string contains an anchor: of its 20-byte pieces, the one with the smallest hash. Equal
   strings have their anchor at the same place, so only strings with equal anchors need comparing.
2. Documents emit, for each anchor that occurs more than once in the corpus, the bytes of all strings
   that it anchors: fewer than 180.
3. The pieces of text that share anchors are sorted as a suffix array of many small documents is built
   column by column. Each round puts one more symbol in front of every piece, re-sorts the pieces by it
   and updates the lengths of the prefixes that neighbours have in common. Neighbours with 100 bytes in
   common hold the same string, and every piece but the earliest marks it for removal.

Spark's shuffle files take the place of the sequential files between rounds: a task works through its
sorted share in batches of whole anchor groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.bit_filter import broadcast_filter, maybe_in
from seatwise.llm.text_arrays import TextSlice, byte_codes, mix, span_hashes, text_slices
from seatwise.session import materialize, ship_package

#: Bytes of an anchor.
ANCHOR = 20
#: Bits of the filter of repeated anchors (16 MB).
ANCHOR_FILTER_BITS = 1 << 27
#: Pieces sorted at a time, and from how many pieces on an anchor is dealt out over the cluster.
BATCH_PIECES = 30000
COMMON_ANCHOR = 50000

_CODES = byte_codes(7)
#: Stands for "no byte" in the table of columns; UTF-8 never has it.
_NONE = 255


def anchors(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Hash, text, place, first and last anchored string start of every anchor, places in the slice."""
    data, offsets = part.data, part.offsets
    width = length - ANCHOR + 1
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, int, int, int, int))
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(data, at, at + ANCHOR, _CODES)
    low = np.uint64(0xFFFFFFFF)
    least = hashes & ~low | (low - at.astype(np.uint64))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:len(least) - step], least[step:])
        covered += step
    chosen = (low - (least & low)).astype(np.int64)
    starts = np.arange(len(chosen))
    text = np.searchsorted(offsets, starts, "right") - 1
    fits = starts + length <= offsets[text + 1]
    starts, chosen, text = starts[fits], chosen[fits], text[fits]
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen))[:len(first)] - 1
    place = chosen[first]
    return hashes[place], text[first], place, starts[first], starts[last]


def _bytes_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as a binary column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(data[at].tobytes())])


def later_strings(columns: np.ndarray, group: np.ndarray, rank: np.ndarray,
                  length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last column at which each piece has a string that a piece of lower rank has as well.

    ``columns`` holds one row per column and one entry per piece, aligned at their anchors. ``group``
    numbers the pieces' anchors in ascending order. Pieces without such a string get -1 twice.
    """
    count = columns.shape[1]
    order = np.arange(count)
    common = np.zeros(count + 1, np.int32)
    first, last = np.full(count, -1), np.full(count, -1)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        turn = np.argsort(symbols, kind="stable")
        turn = turn[np.argsort(group[order[turn]], kind="stable")]
        order, symbols = order[turn], symbols[turn]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != _NONE)
                              & (group[order[1:]] == group[order[:-1]])) + 1
        grown = np.zeros(count + 1, np.int32)
        if len(same):
            spans = np.stack([turn[same - 1] + 1, turn[same] + 1], axis=1).ravel()
            grown[same] = np.minimum.reduceat(common, spans)[::2] + 1
        common = grown
        if column + length <= len(columns) and (common >= length).any():
            runs = np.flatnonzero(common[:-1] < length)
            least = np.repeat(np.minimum.reduceat(rank[order], runs), np.diff(runs, append=count))
            later = order[rank[order] > least]
            first[later] = column
            last[later] = np.maximum(last[later], column)
    return first, last


def _compare(table: pa.Table, length: int) -> pa.RecordBatch:
    """The removed stretch of every piece of some whole anchor groups."""
    table = table.combine_chunks()
    anchor, doc, place, lead = (table.column(name).to_numpy() for name in ("anchor", "doc_id", "place", "lead"))
    pieces = table.column("piece").combine_chunks()
    pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset:pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)
    sizes = np.diff(offsets)
    group = np.cumsum(np.diff(anchor, prepend=anchor[:1]) != 0).astype(np.uint16)
    columns = np.full((2 * length - ANCHOR, len(anchor)), _NONE, np.uint8)
    row = np.arange(offsets[0], offsets[-1]) - np.repeat(offsets[:-1] - (length - ANCHOR - lead), sizes)
    columns[row, np.repeat(np.arange(len(anchor)), sizes)] = data[offsets[0]:offsets[-1]]
    by_place = np.lexsort((place, doc))
    new = (np.diff(doc[by_place], prepend=-1) != 0) | (np.diff(place[by_place], prepend=-1) != 0)
    rank = np.empty(len(anchor), np.int64)
    rank[by_place] = np.cumsum(new)
    first, last = later_strings(columns, group, rank, length)
    hit = first >= 0
    base = place[hit] - (length - ANCHOR)
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(doc[hit]), "start": pa.array(base + first[hit]),
                                       "end": pa.array(base + last[hit] + length)})


def _anchor_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables of whole anchor groups, without groups of one."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < BATCH_PIECES:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        anchor = table.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchor, anchor[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        rows -= cut
    if held:
        yield pa.Table.from_batches(held)


_PIECES = "anchor long, doc_id long, place long, lead long, piece binary"
_STRETCHES = "doc_id long, start long, end long"


def repeated_stretches(texts: DataFrame, length: int, common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """Byte stretches (``doc_id``, ``start``, ``end``) to remove; they may overlap."""
    def list_anchors(batches):
        for part in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"anchor": pa.array(anchors(part, length)[0].view(np.int64))})

    counts = materialize(texts.mapInArrow(list_anchors, "anchor long").groupBy("anchor")
                         .agg(F.count("*").alias("n")).where("n > 1"))
    repeated = broadcast_filter(counts, "anchor", ANCHOR_FILTER_BITS)
    common = broadcast_filter(counts.where(F.col("n") > common_anchor), "anchor")

    def cut(batches):
        for part in text_slices(batches):
            anchor, text, place, first, last = anchors(part, length)
            keep = maybe_in(repeated.value, anchor)
            anchor, text, place, first, last = (x[keep] for x in (anchor, text, place, first, last))
            yield pa.RecordBatch.from_pydict({
                "anchor": pa.array(anchor.view(np.int64)),
                "doc_id": part.rows.column(0).take(pa.array(text)),
                "place": pa.array(place - part.offsets[text]), "lead": pa.array(place - first),
                "piece": _bytes_of(part.data, first, last + length)})

    def compare(batches):
        for table in _anchor_groups(batches):
            anchor = table.column("anchor").to_numpy()
            alone = np.diff(anchor, prepend=anchor[0] - 1 if anchor[0] > -2 ** 63 else 0) != 0
            alone &= np.append(alone[1:], True)
            if not alone.all():
                yield _compare(table.filter(pa.array(~alone)), length)

    def is_common(batches, wanted: bool):
        for batch in batches:
            yield batch.filter(pa.array(maybe_in(common.value, batch.column(0).to_numpy()) == wanted))

    def usual(batches):
        return is_common(cut(batches), False)

    found = (texts.mapInArrow(usual, _PIECES).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, _STRETCHES))
    if counts.where(F.col("n") > common_anchor).isEmpty():
        return found

    def strings(batches):
        """Each anchored string of a very common anchor by a 128-bit hash."""
        for batch in is_common(cut(batches), True):
            for row in batch.to_pylist():
                data = np.frombuffer(row["piece"], np.uint8)
                at = np.arange(len(data) - length + 1)
                one = span_hashes(data, at, at + length, _CODES)
                two = span_hashes(data, at, at + length, mix(_CODES))
                yield pa.RecordBatch.from_pydict({
                    "one": pa.array(one.view(np.int64)), "two": pa.array(two.view(np.int64)),
                    "doc_id": pa.array(np.full(len(at), row["doc_id"])),
                    "start": pa.array(at + row["place"] - row["lead"])})

    each = materialize(texts.mapInArrow(strings, "one long, two long, doc_id long, start long"))
    earliest = each.groupBy("one", "two").agg(F.min(F.struct("doc_id", "start")).alias("earliest"))
    return found.union(each.join(earliest, ["one", "two"]).where("struct(doc_id, start) > earliest")
                       .select("doc_id", "start", (F.col("start") + length).alias("end")))


def remove_repeated_passages(documents: DataFrame, length: int = 100,
                             common_anchor: int = COMMON_ANCHOR, with_bytes: bool = True) -> DataFrame:
    """What is left of every document (``doc_id``, ``text``) without its repeated passages.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in a document with a
    smaller ``doc_id``, or earlier in the same one, overlaps included. Strings are judged on the input.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken removed stretches), ``kept``
    (the remaining bytes, null unless ``with_bytes``) and ``kept_sha256``. A null text counts as empty. Repeated rows of a document
    are answered alike and don't count as earlier; other columns are ignored.

    Pieces around an anchor with more than ``common_anchor`` occurrences are compared by 128-bit hashes
    over the whole cluster instead of in one task; the result is the same.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    stretches = (repeated_stretches(texts.where("doc_id is not null"), length, common_anchor)
                 .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("gone")))

    def keep(batches):
        for part in text_slices(batches):
            out = []
            for i, gone in enumerate(part.rows.column(2)):
                data = part.data[part.offsets[i]:part.offsets[i + 1]]
                spans = 0
                kept = data.tobytes()
                if gone.is_valid:
                    starts = gone.values.field("start").to_numpy()
                    ends = np.maximum.accumulate(gone.values.field("end").to_numpy())
                    opens = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
                    spans = len(opens)
                    left = np.append(0, ends[np.append(opens[1:], len(ends)) - 1])
                    right = np.append(starts[opens], len(data))
                    kept = b"".join(data[a:b].tobytes() for a, b in zip(left, right, strict=True))
                out.append((len(data), len(data) - len(kept), spans, kept if with_bytes else None,
                            hashlib.sha256(kept).hexdigest()))
            sizes, removed, spans, kept, digests = zip(*out, strict=True)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.rows.column(0), "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()), "kept_sha256": pa.array(digests, pa.string())})

    return (texts.join(stretches, "doc_id", "left").select("doc_id", "text", "gone")
            .mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, "
                              "kept_sha256 string"))
