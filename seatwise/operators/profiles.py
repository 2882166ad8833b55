"""Delivered member profiles: validation, quarantine, current versions and seat positions.

A delivery is one JSON document about one member, stored as text with the path and arrival time
of its file. The same file may be delivered more than once, revisions can arrive late, and some
bodies are empty or cut off. These operators parse every body once against a declared schema,
route unusable rows to a quarantine, and reduce the rest to one current version per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatwise.functions.dates import parse_iso_date

SEAT_TITLE = "Councillor"

_TERM = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("termNumber", T.IntegerType()),
    T.StructField("termType", T.StringType()),
    T.StructField("startDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
])

POSITION_SCHEMA = T.StructType([
    T.StructField("role", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("roleType", T.StringType()),
    ])),
    T.StructField("startDate", T.StringType()),
    T.StructField("endDate", T.StringType()),
    T.StructField("startCirca", T.BooleanType()),
    T.StructField("endCirca", T.BooleanType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("departureReason", T.StringType()),
    T.StructField("affiliation", T.StructType([
        T.StructField("term", _TERM),
        T.StructField("represents", T.StructType([T.StructField("regionCode", T.StringType())])),
        T.StructField("departureReason", T.StringType()),
    ])),
])

#: The declared profile document. ``memberId`` is a VARIANT so that its JSON type can be checked
#: (a number is not a member id); ``_corrupt`` receives the text of a body the parser could not
#: read completely. Keys the jobs never use (relations, works, records) are not declared, so their
#: possibly very long text is never materialised.
PROFILE_SCHEMA = T.StructType([
    T.StructField("memberId", T.VariantType()),
    T.StructField("givenName", T.StringType()),
    T.StructField("familyName", T.StringType()),
    T.StructField("honorifics", T.ArrayType(T.StringType())),
    T.StructField("aliases", T.ArrayType(T.StringType())),
    T.StructField("birthYear", T.IntegerType()),
    T.StructField("positions", T.ArrayType(POSITION_SCHEMA)),
    T.StructField("updatedAt", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt"}

#: The values of a profile that end up in the typed profiles and seat positions.
READ_PATHS = ["memberId", "givenName", "familyName", "updatedAt",
              *(f"positions[].{key}" for key in (
                  "role.title", "startDate", "endDate", "departureReason", "affiliation.represents.regionCode",
                  "affiliation.term.termNumber", "affiliation.term.startDate", "affiliation.term.endDate"))]

PROFILE_COLUMNS = ["file_path", "loaded_at", "member_id", "given_name", "family_name",
                   "updated_at", "n_positions", "n_seat_positions"]
CURRENT_COLUMNS = ["member_id", "given_name", "family_name", "updated_at", "loaded_at",
                   "file_path", "n_positions"]
QUARANTINE_COLUMNS = ["file_path", "loaded_at", "reason"]


def distinct_deliveries(docs: DataFrame) -> DataFrame:
    """Exact repeats count once. Rows equal in (file_path, loaded_at) are copies of one delivery,
    so deduplicating on that key is exact; the aggregate combines copies map-side, so a file
    delivered millions of times never lands whole in one task."""
    return docs.dropDuplicates(["file_path", "loaded_at"])


def _strict_item(body: Column) -> Column:
    """``body`` parsed strictly, as the first item of an array that ends with the body's own hash.

    The typed parser forgives single quotes, NaN and text after the object. The strict one stops after the
    first value, but only a body that is one whole value leaves its hash, which it can't hold itself, as the second item.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.xxhash64(body).cast("string"), F.lit("]")))


def _member_id(item: Column, body: Column) -> Column:
    """``memberId`` when the body is a JSON object whose ``memberId`` is a JSON string."""
    whole = F.try_variant_get(item, "$[1]", "long") == F.xxhash64(body)
    mid = F.when(whole, F.try_variant_get(item, "$[0].memberId", "variant"))
    return F.when(F.schema_of_variant(mid) == F.lit("STRING"), mid.cast("string"))


def parse_deliveries(docs: DataFrame) -> DataFrame:
    """Parse each distinct delivery and classify it (see :func:`parse_bodies`)."""
    return parse_bodies(distinct_deliveries(docs))


def parse_bodies(docs: DataFrame) -> DataFrame:
    """Parse the ``body`` of every row and classify it.

    Adds ``doc`` (the parsed struct), ``member_id`` and ``reason``: NULL for a usable body, else
    ``'null'``, ``'empty'`` (only white space) or ``'malformed'`` (not a JSON object with a
    non-empty string ``memberId``).

    The strictly parsed body is generated as a row of its own: Spark would parse a plain column again
    wherever the member id or the reason is used.
    """
    parsed = docs.select("*", F.explode(F.array(_strict_item(F.col("body")))).alias("_item"))
    member_id = _member_id(F.col("_item"), F.col("body"))
    reason = (F.when(F.col("body").isNull(), F.lit("null"))
              .when(F.col("body").rlike(r"^\s*$"), F.lit("empty"))
              .when(member_id.isNull() | (member_id == F.lit("")), F.lit("malformed")))
    doc = F.from_json("body", PROFILE_SCHEMA, _PARSE_OPTIONS)
    return parsed.withColumns({"doc": doc, "member_id": member_id, "reason": reason}).drop("_item")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Distinct unusable deliveries with the reason they were set aside."""
    return distinct_deliveries(parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def typed_profiles(parsed: DataFrame, keep_positions: bool = False, keep=()) -> DataFrame:
    """One typed row per usable delivery; optionally keeps the parsed ``positions`` array and
    the input columns named in ``keep``."""
    positions = F.col("doc.positions")
    seat = F.filter(positions, lambda p: p["role"]["title"] == F.lit(SEAT_TITLE))
    cols = [
        "file_path", "loaded_at", "member_id",
        F.col("doc.givenName").alias("given_name"),
        F.col("doc.familyName").alias("family_name"),
        F.try_to_timestamp(F.col("doc.updatedAt"), F.lit("yyyy-MM-dd'T'HH:mm:ss")).alias("updated_at"),
        F.coalesce(F.size(positions), F.lit(0)).cast("int").alias("n_positions"),
        F.coalesce(F.size(seat), F.lit(0)).cast("int").alias("n_seat_positions"),
    ]
    if keep_positions:
        cols.append(positions.alias("positions"))
    cols += list(keep)
    # size() of a NULL array is -1 with legacy settings and NULL otherwise; both mean "absent".
    out = parsed.where(F.col("reason").isNull()).select(*cols)
    return out.withColumns({c: F.greatest(F.col(c), F.lit(0)) for c in ("n_positions", "n_seat_positions")})


def revision_order(df: DataFrame) -> Column:
    """Ordering key of competing versions: newest ``updated_at`` (NULL oldest), then latest
    arrival, then greatest path. Struct comparison sorts a NULL field first, i.e. oldest."""
    return F.struct(F.col("updated_at"), F.col("loaded_at"), F.col("file_path"))


def current_versions(profiles: DataFrame) -> DataFrame:
    """Keep one version per member: a commutative, idempotent reduce by ``member_id``.

    Because the winner is a maximum, merging deliveries at once or in batches, in any order, or
    merging a batch twice, gives the same table. ``max_by`` is a declarative aggregate, so
    Spark combines partial winners map-side before the shuffle.
    """
    value_cols = [c for c in profiles.columns if c != "member_id"]
    ordered = profiles.withColumn("_order", revision_order(profiles))
    best = ordered.groupBy("member_id").agg(
        F.max_by(F.struct(*value_cols), F.col("_order")).alias("_best"))
    return best.select("member_id", *[F.col("_best").getField(c).alias(c) for c in value_cols])


def seat_positions(current: DataFrame, title: str = SEAT_TITLE, keep=()) -> DataFrame:
    """One typed row per position whose ``role.title`` is exactly ``title``, after the columns named
    in ``keep``.

    ``posexplode`` keeps each element's index as ``position_no`` (1-based), the tie-breaker that
    makes later ordered steps deterministic. This is a narrow transformation: no shuffle.
    """
    exploded = current.select(*keep, "member_id", F.posexplode("positions").alias("_pos", "p"))
    p = F.col("p")
    term = p["affiliation"]["term"]
    return (exploded.where(p["role"]["title"] == F.lit(title))
            .select(
                *keep, F.col("member_id").alias("entity_id"),
                (F.col("_pos") + 1).cast("int").alias("position_no"),
                term["termNumber"].alias("term_no"),
                p["affiliation"]["represents"]["regionCode"].alias("group_key"),
                parse_iso_date(p["startDate"]).alias("start_date"),
                parse_iso_date(p["endDate"]).alias("end_date"),
                p["departureReason"].alias("departure_reason"),
                parse_iso_date(term["startDate"]).alias("term_start"),
                parse_iso_date(term["endDate"]).alias("term_end"),
            ))
