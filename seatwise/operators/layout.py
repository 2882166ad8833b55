"""Printed chronologies rebuilt from positioned words.

Input is one row per word with its document, page, position, font and extraction order. The jobs
find year headings, strip page furniture, cluster words into lines despite small vertical jitter,
split lines into cells by column bands, and assemble footnotes and dated entries.

Pages are the unit of parallelism: the word rows are shuffled once, by (document, page), and every
per-page or per-line step reuses that partitioning. Where a value must flow across pages, a small
side table carries it: the year of the latest heading on an earlier page, or the two-level scans of
:mod:`seatwise.operators.scan` with the page as bucket (the footnote count, the next line, the last
start day). A single long document therefore never becomes a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.dates import parse_mdy
from seatwise.functions.text import extract_first, remove_first, squish
from seatwise.operators.scan import bucketed_fill_down, bucketed_next, bucketed_running_sum

HEADER_FONT = "Serif-Bold"
# A year heading: four digits with any number of asterisks on either side. Only words made of
# digits and asterisks can be part of one.
HEADING_PATTERN = r"^\**\d{4}\**$"
HEADING_WORD_PATTERN = r"^[*0-9]+$"
# Font sizes of body text (entries) and of footnote markers within them; all other sizes are
# footnote text. Compared exactly as doubles.
BODY_SIZES = (12.0, 7.92)
START_BAND_END = 144   # x below this: the start month and day
END_BAND_START = 414   # x at or beyond this (text without ')'): the end date
LINE_TOLERANCE = 3

# Member cell "Surname, Given M. [marker] (PARTY-ST)": party, region code and footnote marker
# (digits not followed by "st", so ordinals such as "1st" are not markers).
REGION_CODE = r"[A-Z]{2}"
MARKER_PATTERN = r"\d+(?!st)"
BRACKETS_PATTERN = r"\(.*\)"



def _line_order() -> list[Column]:
    return [F.col("page"), F.col("line_y")]


def _ordered_join(words: Column, sep: str) -> Column:
    """Join the ``text`` of an array of structs sorted by their leading fields."""
    return F.array_join(F.transform(F.array_sort(words), lambda w: w["text"]), sep)


def drop_last_page(words: DataFrame) -> DataFrame:
    """Remove each document's highest-numbered page (a key to abbreviations, not entries)."""
    last = words.groupBy("doc_id").agg(F.max("page").alias("_last_page"))
    return words.join(last, "doc_id").where(F.col("page") < F.col("_last_page")).drop("_last_page")


def heading_groups(words: DataFrame, pattern: str = HEADING_PATTERN,
                   word_pattern: str = HEADING_WORD_PATTERN) -> DataFrame:
    """(doc_id, page, y, heading_year, last_word_no) for every group of words at one exact
    (page, y) whose texts, joined in word order without separator, form a year heading.

    A cheap aggregate (combined map-side, so it ships about one row per printed line) first finds
    the groups made only of heading-like words (``word_pattern``); only their few words are then
    gathered and joined in order.
    """
    keys = ["doc_id", "page", "y"]
    like = F.col("text").rlike(word_pattern)
    candidates = (words.groupBy(*keys).agg(F.bool_and(like).alias("_all"))
                  .where(F.col("_all")).drop("_all"))
    cand_words = words.where(like).join(candidates, keys, "left_semi")
    groups = cand_words.groupBy(*keys).agg(
        _ordered_join(F.collect_list(F.struct("word_no", "text")), "").alias("_joined"),
        F.max("word_no").alias("last_word_no"))
    return (groups.where(F.col("_joined").rlike(pattern))
            .select(*keys,
                    F.regexp_extract("_joined", r"\d{4}", 0).cast("int").alias("heading_year"),
                    "last_word_no"))


def page_headings(words: DataFrame, pattern: str = HEADING_PATTERN) -> DataFrame:
    """One row per page, each document's last page excluded: ``headings`` maps the ``y`` of every
    year heading on the page to its year, and ``carry_year`` is the year of the latest heading on an
    earlier page. Built from narrow aggregates; it never moves full word rows."""
    heads = heading_groups(words, pattern).groupBy("doc_id", "page").agg(
        F.map_from_entries(F.collect_list(F.struct("y", "heading_year"))).alias("headings"),
        F.max_by("heading_year", "last_word_no").alias("_page_year"))
    document = Window.partitionBy("doc_id")
    earlier = document.orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    return (words.select("doc_id", "page").distinct().join(heads, ["doc_id", "page"], "left")
            .select("doc_id", "page", "headings", F.max("page").over(document).alias("_last_page"),
                    F.last("_page_year", ignorenulls=True).over(earlier).alias("carry_year"))
            .where(F.col("page") < F.col("_last_page")).drop("_last_page"))


def section_headers(words: DataFrame, pattern: str = HEADING_PATTERN, tasks: int | None = None) -> DataFrame:
    """Every word (last page excluded) with the year of the latest heading at or before it in
    (page, word_no) order; words before a document's first heading get NULL.

    The full word rows are shuffled once, by (document, page), also when the small table of pages
    outgrows a broadcast; every later per-page and per-line step reuses that partitioning. ``tasks`` is the
    number of parts they are shuffled into, by default the session's.
    """
    numbers = [] if tasks is None else [tasks]
    marked = words.repartition(*numbers, "doc_id", "page").join(page_headings(words, pattern), ["doc_id", "page"])
    within = Window.partitionBy("doc_id", "page").orderBy("word_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = F.last(F.col("headings")[F.col("y")], ignorenulls=True).over(within)
    return marked.withColumn("start_year", F.coalesce(local, "carry_year")).drop("headings", "carry_year")


def strip_furniture(headed: DataFrame, header_font: str = HEADER_FONT,
                    drop_bottom_line: bool = True) -> DataFrame:
    """Drop intro words (no year yet), header-font words and lone asterisks; then, per page, the
    words on the lowest remaining ``y`` (the page number line), whatever they say."""
    kept = headed.where(F.col("start_year").isNotNull() & (F.col("font_name") != header_font)
                        & (F.col("text") != "*"))
    if drop_bottom_line:
        page = Window.partitionBy("doc_id", "page")
        kept = (kept.withColumn("_bottom", F.max("y").over(page))
                .where(F.col("y") != F.col("_bottom")))
    return kept.select("doc_id", "page", "word_no", "x", "y", "width", "text", "font_size", "start_year")


def cluster_lines(words: DataFrame, tolerance: int = LINE_TOLERANCE) -> DataFrame:
    """Add ``line_y``: words of a page sorted by (y, x, word_no) start a new line when y exceeds
    the previous word's y by more than ``tolerance`` (so lines chain); the line's ``y`` is the
    mean of its words rounded half to even."""
    order = Window.partitionBy("doc_id", "page").orderBy("y", "x", "word_no")
    step = F.col("y") - F.lag("y").over(order)
    opens = F.coalesce(step > tolerance, F.lit(True)).cast("int")
    numbered = words.withColumn("_line", F.sum(opens).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    line = Window.partitionBy("doc_id", "page", "_line")
    return numbered.withColumn("line_y", F.bround(F.avg("y").over(line)).cast("int")).drop("_line")


def _is_body(size: Column) -> Column:
    return F.coalesce(size.isin(*BODY_SIZES), F.lit(False))


def printed_lines(lined: DataFrame, start_band_end: int | Column = START_BAND_END,
                  end_band_start: int | Column = END_BAND_START) -> DataFrame:
    """One row per printed line: the start-day, member and end-date cells of its body words, and the text of
    its small words.

    A line without body words has ``has_body`` false, one without small words no ``small_text``. Lines lie
    within pages, so words that are partitioned by page are not shuffled again; entries and footnotes are both made
    from these rows, of which there are far fewer than words.
    """
    is_body = _is_body(F.col("font_size"))
    cell = (F.when(F.col("x") < start_band_end, F.lit("start_md"))
            .when((F.col("x") >= end_band_start) & ~F.col("text").contains(")"), F.lit("end_text"))
            .otherwise(F.lit("member")))
    lines = lined.withColumn("cell", cell).groupBy("doc_id", "page", "line_y").agg(
        F.min(F.when(is_body, F.col("start_year"))).alias("start_year"),
        F.collect_list(F.when(is_body, F.struct("x", "word_no", "cell", "text"))).alias("_words"),
        F.collect_list(F.when(~is_body, F.struct("x", "word_no", "text"))).alias("_small"))
    return lines.select("doc_id", "page", "line_y", "start_year", (F.size("_words") > 0).alias("has_body"),
                        *[_cell(F.col("_words"), c).alias(c) for c in ("start_md", "member", "end_text")],
                        F.when(F.size("_small") > 0, _ordered_join(F.col("_small"), " ")).alias("small_text"))


def footnotes(lined: DataFrame) -> DataFrame:
    """:func:`footnotes_of_lines` of positioned words with their lines."""
    return footnotes_of_lines(printed_lines(lined))


def footnotes_of_lines(lines: DataFrame) -> DataFrame:
    """Footnotes keyed by their order in the document.

    Small-font words form lines (texts in x order joined by a space); a line starting with digits
    and a space opens a footnote, other lines continue the current one, and lines before the first
    opener are footnote 0. The printed number stays in the text.
    """
    small = lines.where(F.col("small_text").isNotNull()).select(
        "doc_id", "page", "line_y", F.col("small_text").alias("text"))
    opens = F.col("text").rlike(r"^\d+ ").cast("long")
    numbered = bucketed_running_sum(small, ["doc_id"], _line_order(), "page",
                                    {"footnote_no": opens})
    return numbered.groupBy("doc_id", "footnote_no").agg(
        _ordered_join(F.collect_list(F.struct("page", "line_y", "text")), " ").alias("footnote"))


def _cell(words: Column, name: str) -> Column:
    picked = F.filter(words, lambda w: w["cell"] == F.lit(name))
    return F.when(F.size(picked) > 0, _ordered_join(picked, " "))


def line_records(lined: DataFrame, start_band_end: int | Column = START_BAND_END,
                 end_band_start: int | Column = END_BAND_START) -> DataFrame:
    """:func:`records_of_lines` of positioned words with their lines.

    The limits of the column bands are numbers or columns of ``lined``, such as those that
    :func:`seatwise.operators.learned.learn_column_bands` finds for each document.
    """
    return records_of_lines(printed_lines(lined, start_band_end, end_band_start))


def records_of_lines(lines: DataFrame) -> DataFrame:
    """Body lines split into start-day, member and end-date cells, with note lines attached.

    A line whose member cell begins with '(' and more text is a note: it becomes the ``note`` of
    the line above (in page, line order, across pages) and is dropped, as are lines without a
    member cell.
    """
    body = lines.where("has_body").select(
        "doc_id", "page", "line_y", "start_year", "start_md", "member", "end_text")
    is_note = F.col("member").rlike(r"^\(.+")
    with_next = bucketed_next(body, ["doc_id"], _line_order(), "page",
                              {"_next_member": F.col("member")})
    note = F.when(F.col("_next_member").rlike(r"^\(.+"), F.col("_next_member"))
    return (with_next.withColumn("note", note)
            .where(F.col("member").isNotNull() & ~is_note)
            .select("doc_id", "page", "line_y", "start_year", "start_md", "member", "end_text", "note"))


def parse_member_cells(records: DataFrame, name_fixes: DataFrame,
                       region_code: str = REGION_CODE) -> DataFrame:
    """Party, state (text matching ``region_code``), footnote marker and cleaned name of each member
    cell.

    The name drops the first marker, then everything from the first '(' to the last ')', then is
    squished; names listed in ``name_fixes`` (wrong_name, right_name) are replaced.
    """
    m = F.col("member")
    cleaned = squish(remove_first(remove_first(m, MARKER_PATTERN), BRACKETS_PATTERN))
    parsed = records.select(
        "doc_id", "page", "line_y",
        cleaned.alias("_name"),
        extract_first(m, rf"(?<=\()[^(]+(?=-{region_code}\))").alias("party"),
        extract_first(m, rf"(?<=-){region_code}(?=\))").alias("state"),
        extract_first(m, MARKER_PATTERN).try_cast("int").alias("marker"))
    fixes = name_fixes.select(F.col("wrong_name").alias("_name"), "right_name")
    return (parsed.join(fixes, "_name", "left")
            .select("doc_id", "page", "line_y",
                    F.coalesce("right_name", "_name").alias("name"), "party", "state", "marker"))


def undated_entries(records: DataFrame) -> DataFrame:
    """Entries whose printed end date is present but does not read as a date."""
    return (records.where(F.col("end_text").isNotNull() & parse_mdy(F.col("end_text")).isNull())
            .select("doc_id", "page", "line_y", "member", "end_text"))


def chronology(records: DataFrame, members: DataFrame, notes: DataFrame) -> DataFrame:
    """Dated entries: the start day is carried down within a document (across headings), dates
    are parsed as month-day-year, and the footnote whose number equals the marker is attached."""
    filled = bucketed_fill_down(records, ["doc_id"], _line_order(), "page",
                                {"_md": F.col("start_md")})
    md = F.col("_md")
    has_space = md.contains(" ")
    dated = filled.select(
        "doc_id", "page", "line_y", "start_year", "end_text", "note",
        F.substring_index(md, " ", 1).alias("start_month"),
        F.when(has_space, F.expr("substr(_md, instr(_md, ' ') + 1)")).alias("start_day"),
        parse_mdy(F.concat(md, F.lit(", "), F.col("start_year").cast("string"))).alias("start_date"),
        parse_mdy(F.col("end_text")).alias("end_date"))
    notes = notes.select("doc_id", F.col("footnote_no").alias("marker"), "footnote")
    return (dated.join(members, ["doc_id", "page", "line_y"])
            .join(notes, ["doc_id", "marker"], "left")
            .select("doc_id", "page", "line_y", F.col("name").alias("member"), "party", "state",
                    "start_year", "start_month", "start_day", "start_date", "end_date", "note",
                    "footnote"))
