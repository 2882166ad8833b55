"""Data-driven alternatives to fixed rules: column bands learned from word positions, and period
end dates predicted from comparable periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatwise.functions.dates import MONTH_NUMBERS
from seatwise.operators.layout import BODY_SIZES

# A horizontal gap wider than this (points) between two words of a line starts a new cell.
CELL_GAP = 8


def cell_starts(lined: DataFrame, gap: int = CELL_GAP) -> DataFrame:
    """Body words that open a cell: the first word of a line, or one whose gap from the end of the
    previous word on the line is wider than ``gap`` points."""
    line = Window.partitionBy("doc_id", "page", "line_y").orderBy("x", "word_no")
    prev_end = F.lag(F.col("x") + F.col("width")).over(line)
    return (lined.where(F.col("font_size").isin(*BODY_SIZES))
            .withColumn("_gap", F.col("x") - prev_end)
            .where(F.col("_gap").isNull() | (F.col("_gap") > gap))
            .select("doc_id", "page", "line_y", "x", "text"))


def align_pages(words: DataFrame) -> DataFrame:
    """Measure ``x`` from the left edge of each page's text, so a binding margin or a shifted edition
    moves nothing."""
    page = Window.partitionBy("doc_id", "page")
    return words.withColumn("x", F.col("x") - F.min("x").over(page))


def learn_column_bands(lined: DataFrame) -> DataFrame:
    """Per document, the left edges of the start-day, member and end-date columns.

    Dates begin with the name of a month, so the member column is the most frequent start of the other
    cells; the start-day and end-date columns are the most frequent starts of date cells to its left
    and right. The learned bands replace the fixed ones: x below ``member_x`` is the start day, x at
    or beyond ``end_x`` the end date.
    """
    is_date = F.lower(F.rtrim(F.col("text"), F.lit("."))).isin(*MONTH_NUMBERS)
    hist = cell_starts(lined).groupBy("doc_id", "x", is_date.alias("is_date")).agg(
        F.count(F.lit(1)).alias("n"))
    rank = F.struct(F.col("n"), -F.col("x"))
    member = hist.groupBy("doc_id").agg(F.max_by("x", F.when(~F.col("is_date"), rank)).alias("member_x"),
                                        F.sum("n").alias("cell_starts"))
    left, right = F.col("x") < F.col("member_x"), F.col("x") > F.col("member_x")
    dates = (hist.where("is_date").join(member, "doc_id").groupBy("doc_id")
             .agg(F.max_by("x", F.when(left, rank)).alias("start_x"),
                  F.max_by("x", F.when(right, rank)).alias("end_x")))
    return (member.join(dates, "doc_id", "left")
            .select("doc_id", "start_x", "member_x", "end_x", "cell_starts"))


def _split(df: DataFrame, holdout_share: float, seed: int) -> DataFrame:
    bucket = F.pmod(F.xxhash64(F.col("entity_id"), F.lit(seed)), F.lit(1000))
    return df.withColumn("_holdout", bucket < F.lit(int(holdout_share * 1000)))


def end_date_model(periods: DataFrame, examples: Column | None = None, prior: int = 20) -> DataFrame:
    """Per last term, the expected days between the term's end and a period's end.

    Fitted on periods with a known end (and where ``examples`` holds): the median of the term's own periods, drawn towards the median
    of all periods as if ``prior`` more examples had shown that one. So a term with few examples
    follows the rest, and its own ones count more the more there are.
    """
    known = periods.where(F.col("end_date").isNotNull() & F.col("term_end").isNotNull()
                          & ~F.col("end_imputed") & (F.lit(True) if examples is None else examples))
    offset = F.percentile_approx(F.datediff("end_date", "term_end"), 0.5, 10000)
    overall = known.agg(offset.alias("overall")).scalar()
    own = known.groupBy("last_term").agg(offset.alias("own"), F.count(F.lit(1)).alias("examples"))
    terms = periods.select("last_term").distinct().join(own, "last_term", "left")
    n = F.coalesce("examples", F.lit(0))
    return terms.select("last_term", n.alias("examples"), F.round(
        (n * F.coalesce("own", F.lit(0)) + F.lit(prior) * overall) / (n + prior)).cast("int").alias("term_offset"))


def _next_starts(periods: DataFrame) -> DataFrame:
    """Start of each member's following period (``period_no`` plus one), when it has one."""
    return periods.select("entity_id", (F.col("period_no") - 1).alias("period_no"),
                          F.col("start_date").alias("_next_start"))


def apply_end_date_model(periods: DataFrame, model: DataFrame, all_periods: DataFrame) -> DataFrame:
    """Predicted end: the period's last-term end moved by the learned offset, never before the
    period's start and never after the start of the member's next period."""
    predicted = F.least(F.date_add("term_end", F.col("term_offset")), F.col("_next_start"))
    return (periods.join(model, "last_term", "left")
            .join(_next_starts(all_periods), ["entity_id", "period_no"], "left")
            .withColumn("predicted_end_date", F.when(
                predicted.isNotNull(), F.greatest(predicted, F.col("start_date")))))


def predict_missing_end_dates(periods: DataFrame) -> DataFrame:
    """For every period whose end date was imputed: the rule-based end, the learned one, and the number
    of known ends in its last term that the learned one rests on."""
    missing = periods.where(F.col("end_imputed"))
    return (apply_end_date_model(missing, end_date_model(periods), periods)
            .select("entity_id", "period_no", "group_key", "last_term", "term_end",
                    F.col("end_date").alias("rule_end_date"), "predicted_end_date",
                    F.coalesce("examples", F.lit(0)).alias("examples")))


def evaluate_end_date_model(periods: DataFrame, holdout_share: float = 0.2, seed: int = 17) -> DataFrame:
    """Held-out accuracy: fit on members outside the hold-out, then compare the learned end and the
    rule-based fill (later of term end and cohort end) with the known end of held-out periods.
    Returns one row: examples, mean absolute error in days of both methods, and whether the learned
    ends are the better ones."""
    split = _split(periods.where(~F.col("end_imputed") & F.col("end_date").isNotNull()
                                 & F.col("term_end").isNotNull()), holdout_share, seed)
    model = end_date_model(split, ~F.col("_holdout"))
    test = split.where(F.col("_holdout"))
    cohort = (split.where(~F.col("_holdout")).groupBy("last_term")
              .agg(F.min("end_date").alias("_cohort_end")))
    scored = apply_end_date_model(test, model, periods).join(cohort, "last_term", "left")
    rule = F.greatest(F.col("term_end"), F.col("_cohort_end"))
    return scored.agg(
        F.count(F.lit(1)).alias("examples"),
        F.avg(F.abs(F.datediff("predicted_end_date", "end_date"))).alias("learned_mae_days"),
        F.avg(F.abs(F.datediff(rule, "end_date"))).alias("rule_mae_days")).withColumn(
        "learned_is_better", F.col("learned_mae_days") < F.col("rule_mae_days"))
