"""Parse the reporting service's JSON responses into monthly reported consumption."""

from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.functions.dates import is_period, parse_period
from meterproof.functions.text import parse_number, strip_byte_order_mark
from meterproof.operators.columns import with_columns_evaluated_once
from meterproof.operators.skew import repartition_if_small, estimate_task_count
from meterproof.settings import DateWindow

ENTRY_SCHEMA = "struct<lat:string, lon:string, start:string, end:string, data:array<array<string>>>"
REVISION_SCHEMA = (
    "plant_code bigint, month date, fetched_at timestamp_ntz, fetch_id bigint, reported double, "
    "first_reported double, in_first boolean"
)
# Each response explodes into one data point per month of its plant's history.
RESPONSES_PER_TASK = 4096

# Spark's JSON parser stops after the first value and ignores trailing content. To detect that, each
# body is wrapped in an array between two random sentinels. Both are parsed in place only if the body
# is exactly one complete value: a body that closes the array, or opens another, loses a sentinel.
SEAL = uuid4().hex
ENVELOPE_TEMPLATE = '{"bodies":[{"seal":"SEAL"},%s,{"seal":"SEAL"}]}'.replace(
    "SEAL", SEAL
)
ENVELOPE_SCHEMA = "bodies array<struct<seal:string, series:array<{}>>>, damaged string"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _extract_series_list(envelope_col: str) -> Column:
    bodies = f"{envelope_col}.bodies"
    has_sentinels = (
        f"get({bodies}, 0).seal = '{SEAL}' AND get({bodies}, 2).seal = '{SEAL}'"
    )
    return F.expr(
        f"if({has_sentinels} AND {envelope_col}.damaged IS NULL, get({bodies}, 1).series, NULL)"
    )


def decode_entries(payloads: DataFrame, schema: str = ENTRY_SCHEMA) -> DataFrame:
    """Add ``has_entry`` and ``entry``, the first series of each body parsed with ``schema``.

    The few bodies that don't fully match the schema are reparsed with their entries as variants.
    This tolerates malformed later entries and turns fields of the wrong type into nulls.
    """
    envelope = F.format_string(ENVELOPE_TEMPLATE, strip_byte_order_mark(F.col("body")))
    typed = F.from_json(envelope, ENVELOPE_SCHEMA.format(schema), STRICT_JSON_OPTIONS)
    untyped = F.from_json(
        "typed.damaged", ENVELOPE_SCHEMA.format("variant"), STRICT_JSON_OPTIONS
    )
    entries = _extract_series_list("typed")
    variants = _extract_series_list("loose")
    fallback_entry = F.try_variant_get(F.get(variants, 0), "$", schema)
    return with_columns_evaluated_once(
        with_columns_evaluated_once(
            repartition_if_small(payloads), typed=typed
        ).withColumn("loose", untyped),
        has_entry=F.coalesce(F.array_size(entries), F.array_size(variants), F.lit(0))
        > 0,
        entry=F.coalesce(F.get(entries, 0), fallback_entry),
    ).drop("typed", "loose")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse and validate responses, adding ``problem`` (null if valid) and ``entry`` (null if not)."""
    entry = F.col("entry")
    pairs = entry["data"]
    has_valid_fields = (
        parse_number(entry["lat"]).isNotNull()
        & parse_number(entry["lon"]).isNotNull()
        & F.expr(
            "entry.start IS NOT NULL AND entry.end IS NOT NULL AND entry.data IS NOT NULL"
        )
        & F.expr("forall(entry.data, pair -> array_size(pair) <=> 2)")
    )
    has_valid_periods = F.forall(pairs, lambda pair: is_period(pair[0])) & F.expr(
        "size(array_distinct(transform(entry.data, pair -> left(pair[0], 6)))) = size(entry.data)"
    )
    problem = (
        F.when(F.expr("fetch_error IS NOT NULL OR body IS NULL"), "fetch_failed")
        .when(~F.col("has_entry"), "no_entry")
        .when(~has_valid_fields, "bad_field")
        .when(~has_valid_periods, "bad_period")
    )
    validated = with_columns_evaluated_once(decode_entries(payloads), problem=problem)
    return validated.withColumn(
        "entry", F.expr("if(problem IS NULL, entry, NULL)")
    ).drop("has_entry")


def extract_plant_names(payloads: DataFrame) -> DataFrame:
    """Return ``plant_code, name`` for responses whose first series has a string name."""
    entries = decode_entries(
        payloads.filter("fetch_error IS NULL"), "struct<name:variant>"
    )
    named = entries.filter("schema_of_variant(entry.name) = 'STRING'")
    return named.selectExpr("plant_code", "string(entry.name) AS name")


def unusable(parsed: DataFrame) -> DataFrame:
    """Return the invalid responses with their original columns and ``problem``."""
    return parsed.filter("problem IS NOT NULL").drop("entry")


def clear_parsed_bodies(parsed: DataFrame) -> DataFrame:
    """Null out ``body`` for valid responses, to avoid storing it alongside the parsed entry."""
    return parsed.withColumn("body", F.expr("if(problem IS NULL, NULL, body)"))


def explode_reported_series(
    parsed: DataFrame, *extra_cols: str, window: DateWindow | None = None
) -> DataFrame:
    """Explode valid responses into ``plant_code, month, reported, pos``, one row per data point.

    ``pos`` counts from the end of the list, which the service returns newest first. Every valid
    response yields at least one row, so scoring can distinguish it from a missing response: an
    empty series yields a null month, and the first point is kept even if it is outside ``window``.
    """
    pairs = parsed.filter("problem IS NULL").selectExpr(
        "plant_code", *extra_cols, "size(entry.data) AS n_pairs", "entry.data"
    )
    pairs = pairs.selectExpr("*", "posexplode_outer(data) AS (place, pair)")
    pair = F.col("pair")
    if window:
        start, end = (
            f"{day.year:04}{day.month:02}" for day in (window.start, window.end)
        )
        pairs = pairs.filter(
            f"left(pair[0], 6) BETWEEN '{start}' AND '{end}' OR nvl(place, 0) = 0"
        )
    return pairs.select(
        "plant_code",
        parse_period(pair[0]).alias("month"),
        parse_number(pair[1]).alias("reported"),
        F.expr("n_pairs - place AS pos"),
        *extra_cols,
    )


def points(series: DataFrame) -> DataFrame:
    """Drop the null-month placeholder rows from :func:`explode_reported_series` output."""
    return series.filter("month IS NOT NULL")


def extract_metadata(parsed: DataFrame) -> DataFrame:
    """Return each response's coordinates, period range and point counts, or its ``problem``."""
    missing = F.filter("entry.data", lambda pair: parse_number(pair[1]).isNull())
    return parsed.select(
        "plant_code",
        "problem",
        parse_number(F.col("entry.lat")).alias("lat"),
        parse_number(F.col("entry.lon")).alias("lon"),
        F.expr("entry.start AS start_period"),
        F.expr("entry.end AS end_period"),
        F.expr("bigint(array_size(entry.data)) AS n_points"),
        F.array_size(missing).cast("bigint").alias("n_missing"),
    )


def extract_revisions(parsed: DataFrame) -> DataFrame:
    """Explode responses into ``REVISION_SCHEMA`` rows for :func:`latest_revisions`.

    Initial responses have a null ``fetch_id``. Their value is also stored as ``first_reported``.
    """
    return explode_reported_series(parsed, "fetched_at", "fetch_id").selectExpr(
        "plant_code",
        "month",
        "fetched_at",
        "fetch_id",
        "reported",
        "if(fetch_id IS NULL, reported, NULL) AS first_reported",
        "fetch_id IS NULL AS in_first",
    )


def revision_precedence_struct() -> Column:
    """Build a struct that orders revisions by ``fetched_at``, breaking ties by ``fetch_id``."""
    return F.struct("fetched_at", "fetch_id", "reported")


def estimate_revision_tasks(*response_tables: DataFrame) -> int:
    """Estimate how many tasks :func:`latest_revisions` needs for the given response tables."""
    plants = reduce(
        DataFrame.union, (table.select("plant_code") for table in response_tables)
    )
    return estimate_task_count(plants, RESPONSES_PER_TASK)


def latest_revisions(*candidates: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Return the latest revision per plant and month, regardless of input order or duplicates.

    The aggregation requires a sort. If ``n_tasks`` is given, the rows are repartitioned first so
    that no task has to sort all the rows exploded from its input split.
    """
    revisions = reduce(DataFrame.unionByName, candidates)
    if n_tasks:
        revisions = revisions.repartition(n_tasks, "plant_code", "month")
    return (
        revisions.groupBy("plant_code", "month")
        .agg(
            F.max(revision_precedence_struct()).alias("winner"),
            F.expr("max(first_reported) AS first_reported"),
            F.expr("any(in_first) AS in_first"),
        )
        .select("plant_code", "month", "winner.*", "first_reported", "in_first")
    )
