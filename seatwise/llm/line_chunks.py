"""Remove passages of several lines that also stand elsewhere in the corpus.

Every two neighbouring lines of text, with any blank lines between them, are one piece. A passage of
two or more lines is repeated exactly when all its pieces are, so joining pieces finds every repeated
passage in its full length, however short it is and whatever stands around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.session import materialize

#: SQL: the numbers of the lines with a letter or digit; the pieces from each such line to the next.
_SOLID = r"filter(sequence(0, size(lines) - 1), i -> lines[i] rlike r'[\p{L}\p{N}]')"
_PIECES = ("transform(slice(solid, 1, greatest(size(solid) - 1, 0)), (first, i) -> struct(first, solid[i + 1] as last, "
           "unhex(sha2(array_join(slice(lines, first + 1, solid[i + 1] - first + 1), '\\n'), 256)) as digest))")


def _with(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row, although later lambdas read it many times.

    A plain column would be copied into those lambdas by the optimizer and computed for every item.
    """
    return table.select("*", F.explode(F.array(value)).alias(name))


def line_pieces(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``first`` and ``last`` line and ``digest`` of every piece of the documents' texts."""
    lines = _with(documents.select("doc_id", "text"), "lines", F.split("text", "\n", -1))
    return _with(lines, "solid", F.expr(_SOLID)).select("doc_id", F.expr(f"inline({_PIECES})"))


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """Drop every passage of two or more lines that an earlier document, or place, has as well.

    Takes at least ``doc_id`` and ``text`` and returns the same columns with the shorter text, plus
    ``n_lines`` and ``n_removed``. Of equal passages, the one in the smallest ``doc_id`` (then the
    first in the text) stays. Passages are the same when their SHA-256 digests are. Lines without a
    letter or digit, such as blank ones, don't count as lines of a passage: they go when they stand
    inside one, and stay around it. A single repeated line stays. Null and empty texts stay as
    they are, and so do repeated rows of one document. Extra columns may have any names but
    ``n_lines`` and ``n_removed``, which are replaced.
    """
    pieces = materialize(line_pieces(documents.where("doc_id is not null and text is not null")))
    firsts = (pieces.groupBy("digest")
              .agg(F.min(F.struct("doc_id", "first", "last")).alias("kept"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # Where a piece overlaps the one that stays, as in a line written three times, only its rest goes.
    gone = F.expr("sequence(if(doc_id = kept.doc_id, greatest(first, kept.last + 1), first), last)")
    removed = (pieces.join(firsts, "digest").where("struct(doc_id, first, last) <> kept")
               .groupBy("doc_id").agg(F.flatten(F.collect_set(gone)).alias("removed_lines")))

    names = [name for name in documents.columns if name not in ("n_lines", "n_removed", "text", "doc_id")]
    rest = F.struct(*names) if names else F.lit(None)
    rows = documents.select("doc_id", "text", rest.alias("rest")).join(removed, "doc_id", "left")
    changed = F.col("removed_lines").isNotNull()
    lines = _with(rows, "lines", F.split("text", "\n", -1))
    cut = _with(lines, "kept", F.when(changed, F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), i -> lines[i])")))
    out = {"doc_id": F.col("doc_id"),
           "text": F.when(changed, F.array_join("kept", "\n")).otherwise(F.col("text"))}
    return cut.select(
        *[out.get(name, F.col("rest")[name]).alias(name) for name in documents.columns
          if name not in ("n_lines", "n_removed")],
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.when(changed, F.size("lines") - F.size("kept")).otherwise(0).cast("long").alias("n_removed"))
