"""Jobs over positioned words of printed chronologies."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.text import fold_for_search, search_key
from seatwise.operators import layout as L
from seatwise.operators.learned import align_pages, learn_column_bands
from seatwise.session import input_state, materialize, ship_package
from seatwise.sources.tables import read_table

#: Default search text of :func:`chronology_name_search`.
DEFAULT_SEARCH = "Mottvik"
#: Words that one task sorts at a time, so that its memory does not grow with the input.
WORDS_PER_TASK = 200_000


def word_tasks(words: DataFrame) -> int | None:
    """How many tasks the number of words asks for; None leaves it to the session."""
    tasks = -(-words.count() // WORDS_PER_TASK)
    session = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(tasks, session) if tasks > 1 else None


def _with_years(words: DataFrame) -> DataFrame:
    """:func:`seatwise.operators.layout.section_headers` in as many tasks as the number of words asks for."""
    return L.section_headers(words, tasks=word_tasks(words))


class ChronologyJobs:
    """Lazily built DataFrames of the chronology chain for one folder of raw tables.

    ``source`` names the table of positioned words, ``region_code`` the pattern of its region codes.
    """

    def __init__(self, spark: SparkSession, base_dir: str, source: str = "page_words",
                 region_code: str = L.REGION_CODE):
        self.spark = spark
        self.base_dir = base_dir
        self.source = source
        self.region_code = region_code
        self.state = input_state(spark, base_dir)

    def _table(self, name: str, df: DataFrame) -> DataFrame:
        """Tables read by several later steps are written once to the checkpoint folder."""
        return materialize(df, name, (self.base_dir, self.state, self.source, self.region_code))

    @cached_property
    def words(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, self.source)

    @cached_property
    def name_fixes(self) -> DataFrame:
        return read_table(self.spark, self.base_dir, "name_fixes")

    @cached_property
    def headed(self) -> DataFrame:
        return _with_years(self.words)

    @cached_property
    def stripped(self) -> DataFrame:
        return L.strip_furniture(self.headed)

    @cached_property
    def lined(self) -> DataFrame:
        return L.cluster_lines(self.stripped)

    @cached_property
    def lines(self) -> DataFrame:
        return self._table("printed_lines", L.printed_lines(self.lined))

    @cached_property
    def footnotes(self) -> DataFrame:
        return L.footnotes_of_lines(self.lines)

    @cached_property
    def records(self) -> DataFrame:
        return self._table("line_records", L.records_of_lines(self.lines))

    @cached_property
    def members(self) -> DataFrame:
        return L.parse_member_cells(self.records, self.name_fixes, self.region_code)

    @cached_property
    def table(self) -> DataFrame:
        return self._table("chronology", L.chronology(self.records, self.members, self.footnotes))


def section_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each word with the year of the heading it falls under."""
    return ChronologyJobs(spark, base_dir).headed.select("doc_id", "word_no", "page", "start_year")


def stripped_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left after removing intro text, headers, asterisks and page-number lines."""
    return ChronologyJobs(spark, base_dir).stripped.drop("width")


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The printed line (its rounded mean y) of every kept word."""
    return ChronologyJobs(spark, base_dir).lined.select("doc_id", "page", "word_no", "line_y")


def chronology_footnotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Footnote texts keyed by their order in each document."""
    return ChronologyJobs(spark, base_dir).footnotes


def chronology_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw entries with start-day, member and end-date cells and attached notes."""
    return ChronologyJobs(spark, base_dir).records


def member_cell_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned name, party, state and footnote marker of each entry's member cell."""
    return ChronologyJobs(spark, base_dir).members


def chronology_date_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries whose printed end date cannot be read as a date."""
    return L.undated_entries(ChronologyJobs(spark, base_dir).records)


def chronology_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated member entries with notes and footnote texts."""
    return ChronologyJobs(spark, base_dir).table


def chronology_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries under each year heading of each document."""
    return ChronologyJobs(spark, base_dir).table.groupBy("doc_id", "start_year").agg(
        F.count(F.lit(1)).alias("entries"))


def chronology_party_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries and documents by party and decade of start."""
    t = ChronologyJobs(spark, base_dir).table
    decade = (F.col("start_year") - F.pmod(F.col("start_year"), F.lit(10))).cast("int")
    return t.groupBy("party", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("doc_id").alias("documents"))


def footnote_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markers without footnote text, and footnotes no entry refers to."""
    jobs = ChronologyJobs(spark, base_dir)
    markers = (jobs.members.where(F.col("marker").isNotNull())
               .select("doc_id", F.col("marker").cast("long").alias("footnote_no")).distinct())
    notes = jobs.footnotes.select("doc_id", "footnote_no")
    missing = markers.join(notes, ["doc_id", "footnote_no"], "left_anti").withColumn(
        "kind", F.lit("missing_text"))
    unreferenced = (notes.where(F.col("footnote_no") >= 1)
                    .join(markers, ["doc_id", "footnote_no"], "left_anti")
                    .withColumn("kind", F.lit("unreferenced")))
    return missing.unionByName(unreferenced)


def word_font_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and documents per (font name, font size)."""
    return ChronologyJobs(spark, base_dir).words.groupBy("font_name", "font_size").agg(
        F.count(F.lit(1)).alias("words"), F.countDistinct("doc_id").alias("documents"))


def document_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: pages, words, last page, year headings found and entries recovered."""
    jobs = ChronologyJobs(spark, base_dir)
    base = jobs.words.groupBy("doc_id").agg(
        F.countDistinct("page").alias("pages"), F.count(F.lit(1)).alias("words"),
        F.max("page").alias("last_page"))
    # The last page is left out among the few headings, so the words need not be shuffled by document.
    heads = (L.heading_groups(jobs.words).join(base.select("doc_id", "last_page"), "doc_id")
             .where(F.col("page") < F.col("last_page")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("headings")))
    entries = jobs.table.groupBy("doc_id").agg(F.count(F.lit(1)).alias("entries"))
    return (base.join(heads, "doc_id", "left").join(entries, "doc_id", "left")
            .select("doc_id", "pages", "words", "last_page",
                    F.coalesce("headings", F.lit(0)).cast("long").alias("headings"),
                    F.coalesce("entries", F.lit(0)).cast("long").alias("entries")))


def chronology_name_search(spark: SparkSession, base_dir: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    """Entries whose member name contains ``text``, ignoring case, accents and spacing."""
    ship_package(spark)
    needle = fold_for_search(text) or ""
    t = ChronologyJobs(spark, base_dir).table
    return (t.where(search_key(F.col("member")).contains(needle))
            .select("doc_id", "page", "line_y", "member", "start_date"))


def learned_column_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, column left edges learned from where cells start.

    ``agreement`` is the share of body words that the fixed bands put in the same cell as the
    learned ones."""
    jobs = ChronologyJobs(spark, base_dir)
    lined = jobs._table("lined_words", jobs.lined)
    bands = learn_column_bands(lined)
    body = lined.where(F.col("font_size").isin(*L.BODY_SIZES)).join(bands, "doc_id")
    def cell(start_end, end_start):
        return (F.when(F.col("x") < start_end, F.lit("start_md"))
                .when((F.col("x") >= end_start) & ~F.col("text").contains(")"), F.lit("end_text"))
                .otherwise(F.lit("member")))
    agree = body.groupBy("doc_id").agg(F.avg(
        (cell(F.lit(L.START_BAND_END), F.lit(L.END_BAND_START))
         == cell(F.col("member_x"), F.coalesce("end_x", F.lit(L.END_BAND_START)))).cast("double"))
        .alias("agreement"))
    return bands.join(agree, "doc_id", "left")


def records_by_learned_columns(words: DataFrame) -> DataFrame:
    """Raw entries, as :func:`chronology_records` gives them, of editions whose columns may stand anywhere.

    The columns are found in each document's own ``words``, after the pages are aligned.
    """
    tasks = word_tasks(words)
    lined = materialize(L.cluster_lines(L.strip_furniture(align_pages(L.section_headers(words, tasks=tasks)))))

    def by_page(df: DataFrame) -> DataFrame:
        return df if tasks is None else df.repartition(tasks, "doc_id", "page")

    bands = learn_column_bands(by_page(lined)).select("doc_id", "member_x", "end_x")
    lines = L.printed_lines(by_page(lined.join(bands, "doc_id", "left")), F.col("member_x"), F.col("end_x"))
    return L.records_of_lines(materialize(lines))
