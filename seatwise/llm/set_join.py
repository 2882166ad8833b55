"""Exact similarity join of documents as sets of word shingles, reported as linked groups.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a threshold. The
join skips work through what sets have in common:

* Documents with the same set are one set from then on.
* An inverted index holds, of every set, only the shingles among which a similar set must share one:
  the first few in a common order, rare shingles first. Lists are split by the size of the sets, and
  entries keep their position in that order; from position and size alone most of a list is skipped.
* Each list first checks its members against one set only, the one with the earliest position. Sets
  linked to it have their answer through it, so members of one group are never compared with each
  other. Only what else is left of lists of three or more is compared, between different groups.

* A few hundred parity bits of every set bound from below how much two sets differ, which rules out
  most of the pairs that are left.

Every remaining candidate is compared on its whole set, so no link is lost and none is invented.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.bit_filter import broadcast_filter, maybe_in
from seatwise.llm.components import components
from seatwise.llm.text_arrays import byte_codes, int64_lists, mix, sequence_hashes, text_slices
from seatwise.llm.vector_sums import vector_sum
from seatwise.session import materialize, ship_package

#: Cells of the table of approximate shingle counts that orders shingles from rare to common.
COUNT_CELLS = 1 << 20
#: Bits of the filter of shingles that occur in more than one set's first few (16 MB).
SHINGLE_FILTER_BITS = 1 << 27
#: 64-bit words of parity bits per set.
PARITY_WORDS = 8


def _list_keys(grams: np.ndarray, size: int, percent: int) -> np.ndarray:
    """The index lists of a set's first shingles: one per shingle and power of two of the set's size.

    A set that may be linked to one below its power of two is in the lists of both.
    """
    if not size:
        return grams
    level = size.bit_length()
    keys = mix(grams + np.uint64(level))
    if percent * size < 100 << (level - 1):
        keys = np.append(keys, mix(grams + np.uint64(level - 1)))
    return keys


def _sets(batches, width: int, keep=None) -> Iterator[tuple]:
    """For slices of rows: ids and each text's distinct shingles, sorted."""
    codes = byte_codes(1, lower=True)
    for part in text_slices(batches):
        ids = part.rows.column(0).to_numpy(zero_copy_only=False)
        if keep is not None and not (wanted := maybe_in(keep, ids)).any():
            continue
        words = part.words(codes)
        grams = words.shingles(width)
        out = []
        for i in range(len(ids)) if keep is None else np.flatnonzero(wanted):
            start, end = words.bounds[i], words.bounds[i + 1]
            if end - start >= width:
                out.append(np.unique(grams[start:end - width + 1]))
            elif end > start:
                out.append(sequence_hashes(words.hashes[start:end], end - start))
            else:
                out.append(np.zeros(0, np.uint64))
        yield (ids if keep is None else ids[wanted]), out


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """Approximate numbers of documents per shingle, in a table of fixed size over all documents."""
    def count(batches):
        cells = np.zeros(COUNT_CELLS)
        for _, sets in _sets(batches, width):
            cells += np.bincount(np.concatenate(sets) & np.uint64(COUNT_CELLS - 1),
                                 minlength=COUNT_CELLS)
        return cells

    return vector_sum(texts, count, COUNT_CELLS).astype(np.float32)


def linked_documents(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` similar.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` reachable by links. Words are separated by ASCII white space and compared
    without regard to the case of A-Z. A text with fewer words than ``width`` is one shingle; a null
    or wordless text has an empty set, is linked with nothing and is its own group. Repeated rows of
    a document count once. Other columns are ignored; an empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    counts = spark.sparkContext.broadcast(shingle_counts(texts, width))

    def summarise(batches):
        for ids, sets in _sets(batches, width):
            one, two, parity, firsts = [], [], [], []
            for grams in sets:
                one.append(grams.sum(dtype=np.uint64))
                two.append(np.bitwise_xor.reduce(grams * (grams | np.uint64(1))) if len(grams) else 0)
                bits = np.bincount(grams >> np.uint64(20) & np.uint64(64 * PARITY_WORDS - 1),
                                   minlength=64 * PARITY_WORDS) & 1
                parity.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                need = -(-percent * len(grams) // 100)
                order = np.argsort(counts.value[grams & np.uint64(COUNT_CELLS - 1)], kind="stable")
                firsts.append(_list_keys(grams[order[:len(grams) - need + 1]], len(grams), percent))
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()),
                "size": pa.array([len(grams) for grams in sets], pa.int64()),
                "one": pa.array(np.array(one, np.uint64).view(np.int64)),
                "two": pa.array(np.array(two, np.uint64).view(np.int64)),
                "parity": int64_lists(parity), "firsts": int64_lists(firsts)})

    summary = materialize(texts.mapInArrow(
        summarise, "doc_id long, size long, one long, two long, parity array<long>, firsts array<long>"))
    shared = broadcast_filter(summary.select(F.explode("firsts").alias("shingle")).groupBy("shingle")
                              .agg(F.count("*").alias("n")).where("n > 1"), "shingle", SHINGLE_FILTER_BITS)

    def drop_unshared(batches):
        """Leave out index entries of shingles that no other set has among its first; keep places."""
        for batch in batches:
            firsts = batch.column(batch.schema.get_field_index("firsts"))
            values, sizes = firsts.flatten().to_numpy(), np.diff(firsts.offsets.to_numpy())
            size = batch.column(batch.schema.get_field_index("size")).to_numpy()
            places = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            places %= np.repeat(size + -percent * size // 100 + 1, sizes)
            keep = maybe_in(shared.value, values)
            offsets = pa.array(np.concatenate([[0], np.cumsum(keep)])[np.append(0, np.cumsum(sizes))]
                               .astype(np.int32))
            columns = {name: batch.column(name) for name in ("doc_id", "size", "one", "two", "parity")}
            yield pa.RecordBatch.from_pydict(columns | {
                "firsts": pa.ListArray.from_arrays(offsets, pa.array(values[keep])),
                "places": pa.ListArray.from_arrays(offsets, pa.array(places[keep]))})

    same = ["size", "one", "two"]
    lists = "parity array<long>, firsts array<long>, places array<long>"
    distinct = materialize(
        summary.where("size > 0")
        .mapInArrow(drop_unshared, f"doc_id long, size long, one long, two long, {lists}").groupBy(*same)
        .agg(F.min("doc_id").alias("doc"), F.min_by(F.struct("parity", "firsts", "places"), "doc_id").alias("set"))
        .select(*same, "doc", "set.*"))

    entries = distinct.select("doc", "size", F.inline(F.arrays_zip("places", "firsts"))).toDF(
        "doc", "size", "place", "shingle")
    heads = (entries.groupBy("shingle")
             .agg(F.min(F.struct("place", "doc", "size")).alias("head"), F.count("*").alias("n"))
             .where("n > 1"))
    index = materialize(entries.join(heads, "shingle").where("doc <> head.doc"))

    def reaches(a: str, b: str) -> str:
        """SQL: the sizes, and what can still follow the shared shingle, allow a link."""
        return (f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size) and "
                f"{100 + percent} * least({a}.size - {a}.place, {b}.size - {b}.place)"
                f" >= {percent} * ({a}.size + {b}.size)")

    def linked(pairs: DataFrame) -> DataFrame:
        """The candidate pairs that are similar enough, judged on their whole sets."""
        facts = distinct.select("doc", "size", "parity")
        differ = " + ".join(f"bit_count(parity_a[{i}] ^ parity_b[{i}])" for i in range(PARITY_WORDS))
        close = materialize(
            pairs.distinct().join(facts.toDF("a", "size_a", "parity_a"), "a")
            .join(facts.toDF("b", "size_b", "parity_b"), "b")
            .where(f"{100 + percent} * ({differ}) <= {100 - percent} * (size_a + size_b)").select("a", "b"))
        wanted = broadcast_filter(close.select(F.explode(F.array("a", "b")).alias("doc")), "doc")

        def whole_sets(batches):
            for ids, sets in _sets(batches, width, wanted.value):
                yield pa.RecordBatch.from_pydict({"doc": pa.array(ids, pa.int64()), "grams": int64_lists(sets)})

        sets = materialize(texts.mapInArrow(whole_sets, "doc long, grams array<long>"))
        common = F.size(F.array_intersect("grams_a", "grams_b"))
        return materialize(
            close.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
            .where(100 * common >= percent * (F.size("grams_a") + F.size("grams_b") - common)).select("a", "b"))

    first = linked(
        index.alias("x").where(reaches("x", "head"))
        .select(F.col("doc").alias("a"), F.col("head.doc").alias("b")))
    groups = components(first)

    rest = index.where("n > 2").drop("head", "n")
    grouped = (rest.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
               .withColumn("component", F.coalesce("component", "doc")))
    main = (grouped.groupBy("shingle", "component").agg(F.count("*").alias("n"))
            .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.count("*").alias("groups"))
            .where("groups > 1").drop("groups"))
    mixed = materialize(grouped.join(main, "shingle"))
    apart = (mixed.where("component <> main").alias("x").join(mixed.alias("y"), "shingle")
             .where("x.component <> y.component and (y.component = y.main or x.doc < y.doc)")
             .where(reaches("x", "y"))
             .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")))
    groups = components(first.union(linked(apart)))

    chosen = (distinct.select(*same, "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
              .select(*same, F.coalesce("component", "doc").alias("component_id")))
    return (summary.select("doc_id", *same).dropDuplicates(["doc_id"]).join(chosen, same, "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))
