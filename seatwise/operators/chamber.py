"""The whole chamber over time: party strength after every change, and tenures split into mandates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatwise.operators.scan import bucketed_next


def party_balance(tenures: DataFrame, since: str = "1914-01-01") -> DataFrame:
    """Members of each party, and of the whole chamber, after every day on which the party changed.

    ``tenures`` has ``party``, ``start_date`` and ``end_date``; the end date is the first day out of office.
    Tenures that lack a date or end before they start are left out. Those that began before ``since``
    count from that day. A null party is a party of its own.

    Changes are summed per day first, so the ordered sums run over calendar days, however many members
    there are.
    """
    first = F.lit(since).cast("date")
    held = tenures.where((F.col("start_date") < F.col("end_date")) & (F.col("end_date") >= first))
    changes = held.select("party", F.inline(F.array(
        F.struct(F.greatest("start_date", first).alias("date"), F.lit(1).alias("change")),
        F.struct(F.col("end_date").alias("date"), F.lit(-1).alias("change")))))
    daily = changes.groupBy("date", "party").agg(F.sum("change").alias("change"))
    to_date = (Window.unboundedPreceding, Window.currentRow)
    chamber = daily.groupBy("date").agg(F.sum("change").alias("change")).select(
        "date", F.sum("change").over(Window.orderBy("date").rowsBetween(*to_date)).alias("all_members"))
    party = Window.partitionBy("party").orderBy("date").rowsBetween(*to_date)
    return (daily.withColumn("members", F.sum("change").over(party)).join(chamber, "date")
            .select("date", "party", "members", "all_members"))


def seat_mandates(lanes: DataFrame, periods: DataFrame, remainders: DataFrame, calendar: DataFrame,
                  cycle: int = 3) -> DataFrame:
    """Split each period at the regular elections of its seat.

    A seat is elected every ``cycle`` terms, the last of which has the lane's remainder (``remainders``:
    ``lane``, ``remainder``). Later mandates of a period are 'regular'. The first is 'regular' if it begins
    with the cycle and nobody else held the seat in it; otherwise it is 'unexpired', or 'continued' when
    the same member already held the seat in that cycle. Periods without lane, terms or remainder are
    left out.
    """
    terms = periods.select("entity_id", "period_no", "first_term", "last_term")
    held = (lanes.where("lane is not null").join(terms, ["entity_id", "period_no"])
            .where("first_term is not null and last_term is not null").join(remainders, "lane"))
    # From the latest holder to the earliest, so the next row is the seat's previous period.
    backwards = [F.col("start_date").desc_nulls_first(), F.col("end_date").desc_nulls_first(),
                 F.col("entity_id").desc(), F.col("period_no").desc()]
    held = bucketed_next(held, ["group_key", "lane"], backwards, -F.coalesce(F.year("start_date"), F.lit(1 << 30)),
                         {"_holder": F.col("entity_id"), "_until": F.col("last_term")})

    def cycle_end(term: str):
        return F.col(term) + F.pmod(F.col("remainder") - F.col(term), F.lit(cycle))

    opens = F.col("_ends") - (cycle - 1)
    split = (held.where("first_term <= last_term")
             .select("*", F.posexplode(F.sequence(cycle_end("first_term"), cycle_end("last_term"), F.lit(cycle)))
                     .alias("_no", "_ends"))
             .withColumns({"from_term": F.greatest("first_term", opens), "to_term": F.least("last_term", "_ends"),
                           "_reaches": F.coalesce(F.col("_until") >= opens, F.lit(False))}))
    kind = (F.when((F.col("_no") > 0) | ((F.col("from_term") == opens) & ~F.col("_reaches")), F.lit("regular"))
            .when(F.col("_reaches") & (F.col("_holder") == F.col("entity_id")), F.lit("continued"))
            .otherwise(F.lit("unexpired")))
    starts = calendar.where("term_no is not null").groupBy("term_no").agg(F.min("term_start").alias("date"))
    own = starts.select(F.col("term_no").alias("from_term"), F.col("date").alias("_from"))
    following = starts.select((F.col("term_no") - 1).alias("_ends"), F.col("date").alias("_next"))
    return (split.join(own, "from_term", "left").join(following, "_ends", "left")
            .select("group_key", "lane", "entity_id", "period_no", (F.col("_no") + 1).alias("mandate_no"),
                    kind.alias("kind"), "from_term", "to_term",
                    F.when(F.col("_no") == 0, F.col("start_date")).otherwise(F.col("_from")).alias("start_date"),
                    F.when(F.col("to_term") == F.col("last_term"), F.col("end_date"))
                    .otherwise(F.col("_next")).alias("end_date")))
