"""Parse verdict logs into results and format new verdicts as log lines."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterproof.functions.dates import parse_date
from meterproof.functions.stats import LOGGED_VERDICTS, PENDING, UNDEFINED, label_status
from meterproof.functions.text import (
    format_log_line,
    format_score,
    extract_labelled_field,
    parse_id,
    parse_number,
    split_ids,
)

LOG_FIELDS = ["loc_id", "plant_text", "r2_text", "date_text"]


def split_log_fields(lines: DataFrame) -> DataFrame:
    """Extract the four ``LOG_FIELDS`` from ``log_line`` as strings; missing fields are null."""
    line = F.col("log_line")
    return lines.withColumns(
        {name: extract_labelled_field(line, n) for n, name in enumerate(LOG_FIELDS, 1)}
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add ``loc_id, r2_text, plant_code, date_attr`` and ``is_valid`` to every line.

    A line is valid if it has all four fields and a parseable plant code. Malformed lines retain
    any fields that can be parsed.
    """
    plant_code = parse_id(F.col("plant_text"))
    has_fields = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in LOG_FIELDS))
    columns = {
        "plant_code": plant_code,
        "date_attr": parse_date(F.col("date_text")),
        "is_valid": has_fields & plant_code.isNotNull(),
    }
    return split_log_fields(lines).withColumns(columns).drop("plant_text", "date_text")


def invalid_lines(lines: DataFrame) -> DataFrame:
    return parse_log_lines(lines).filter("NOT is_valid").select(*lines.columns)


def get_logged_plants(lines: DataFrame) -> DataFrame:
    """Return the distinct plant codes in the logs, including those on malformed lines."""
    code = parse_id(
        extract_labelled_field(F.col("log_line"), LOG_FIELDS.index("plant_text") + 1)
    )
    return lines.select(code.alias("plant_code")).dropna().distinct()


def exclude_logged_plants(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter out rows whose plant appears in any log."""
    return df.join(get_logged_plants(lines), "plant_code", "left_anti")


def exclude_written_plants(df: DataFrame, written_lines: DataFrame) -> DataFrame:
    """Filter out rows whose plant appears in log lines written by this library.

    Unlike :func:`exclude_logged_plants`, this also matches codes that are not allowed in a valid
    line, such as negative ones.
    """
    codes = split_log_fields(written_lines).selectExpr(
        "try_cast(plant_text AS bigint) AS plant_code"
    )
    return df.join(codes, "plant_code", "left_anti")


def results(lines: DataFrame, threshold: float) -> DataFrame:
    """Return one result per valid line, with a status derived from the score as logged."""
    status = label_status(parse_number(F.col("r2_text")), threshold).alias("status")
    passthrough_cols = [
        name for name in lines.columns if name not in ("log_name", "log_line")
    ]
    valid_lines = parse_log_lines(lines).filter("is_valid")
    return valid_lines.select(
        *passthrough_cols, "date_attr", "plant_code", "loc_id", "r2_text", status
    )


def to_ledger_rows(lines: DataFrame) -> DataFrame:
    """Convert every line to a typed ledger row. Invalid lines are flagged and have null values."""
    is_valid = F.col("is_valid")
    return parse_log_lines(lines).select(
        "line_id",
        F.col("log_name").alias("verdict"),
        "is_valid",
        F.when(is_valid, F.col("plant_code")).alias("plant_code"),
        F.when(is_valid, split_ids(F.col("loc_id"))).alias("location_ids"),
        F.when(is_valid, parse_number(F.col("r2_text"))).alias("r2"),
        F.when(is_valid, F.col("date_attr")).alias("run_date"),
    )


def latest_line_agg(*columns: str) -> Column:
    """Build an aggregate that selects ``date_attr, line_id`` and ``columns`` from the latest line.

    Lines are ordered by date, with null dates treated as oldest. The highest id breaks ties.
    """
    return F.max(F.struct("date_attr", "line_id", *columns))


def current_verdicts(lines: DataFrame) -> DataFrame:
    """Return each plant's latest valid line, valid line count, and whether verdicts conflict."""
    return (
        parse_log_lines(lines)
        .filter("is_valid")
        .groupBy("plant_code")
        .agg(
            latest_line_agg("loc_id", "r2_text", "log_name").alias("line"),
            F.expr("count(*) AS n_lines"),
            F.expr("min(log_name) <> max(log_name) AS conflicting"),
        )
        .selectExpr(
            "plant_code",
            "line.line_id",
            "line.date_attr",
            "line.loc_id",
            "line.r2_text",
            "line.log_name AS verdict",
            "n_lines",
            "conflicting",
        )
    )


def with_log_line(
    verdicts: DataFrame, run_date: date, locations_col: str = "loc_id"
) -> DataFrame:
    """Add each verdict's ``log_line``. It is null for pending plants, so later runs retry them."""
    line = format_log_line(
        F.col(locations_col), F.col("plant_code"), F.col("r2"), F.lit(run_date)
    )
    return verdicts.withColumn("log_line", F.when(F.col("verdict") != PENDING, line))


def select_log_lines(verdicts: DataFrame) -> DataFrame:
    """Select ``log_name, log_line`` for verdicts with a non-null log line."""
    return verdicts.filter("log_line IS NOT NULL").selectExpr(
        "verdict AS log_name", "log_line"
    )


def compute_backlog(snapshot: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each snapshot plant as ``todo``, ``logged`` or ``hidden`` (only malformed lines)."""
    plants = (
        snapshot.filter("plant_code IS NOT NULL")
        .groupBy("plant_code")
        .agg(F.expr("count(DISTINCT location_id) AS n_locations"))
    )
    line_counts = (
        parse_log_lines(lines)
        .groupBy("plant_code")
        .agg(F.expr("count(*) AS n_lines"), F.expr("count_if(is_valid) AS n_valid"))
    )
    progress = "CASE WHEN n_lines = 0 THEN 'todo' WHEN n_valid > 0 THEN 'logged' ELSE 'hidden' END"
    plant_counts = plants.join(line_counts, "plant_code", "left").fillna(
        0, ["n_lines", "n_valid"]
    )
    return plant_counts.withColumn("progress", F.expr(progress))


def compute_verdict_drift(current: DataFrame, scores: DataFrame) -> DataFrame:
    """Compare each plant's logged and recomputed verdicts and classify the change as ``drift``."""
    logged = current.select(
        "plant_code",
        F.col("verdict").alias("logged_verdict"),
        parse_number(F.col("r2_text")).alias("logged_r2"),
    )
    drift = F.expr("""CASE WHEN logged_verdict IS NULL THEN 'new'
                WHEN verdict IS NULL THEN 'gone'
                WHEN verdict = logged_verdict THEN 'same'
                ELSE 'changed' END""")
    recomputed = scores.select("plant_code", "verdict", "r2")
    return logged.join(recomputed, "plant_code", "full").withColumn("drift", drift)


def count_log_lines(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct line in each log."""
    return lines.groupBy("log_name", "log_line").agg(F.expr("count(*) AS n_copies"))


def compute_run_counts(
    pairs: DataFrame, verdicts: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row of pair, plant, outcome and result counts for a run starting from ``lines``."""
    logged = get_logged_plants(lines).withColumn("skipped", F.lit("skipped"))
    plants = verdicts.join(logged, "plant_code", "left")
    record_kinds = (
        plants.selectExpr("coalesce(skipped, verdict) AS kind")
        .union(pairs.selectExpr("'pair'"))
        .union(parse_log_lines(lines).filter("is_valid").selectExpr("'result'"))
    )
    outcomes = ["skipped", *LOGGED_VERDICTS, PENDING]
    metric_kinds = {
        "n_pairs": ["pair"],
        "n_plants": outcomes,
        **{f"n_{outcome}": [outcome] for outcome in outcomes},
        "n_results": ["result", *LOGGED_VERDICTS],
    }
    kind = F.col("kind")
    return record_kinds.agg(
        *(
            F.count_if(kind.isin(kinds)).alias(name)
            for name, kinds in metric_kinds.items()
        )
    )


def get_unscored_plants(verdicts: DataFrame, current: DataFrame) -> DataFrame:
    """Return plants whose verdict (logged if available, else new) is undefined or pending."""
    logged = current.selectExpr(
        "plant_code", "verdict AS logged", "n_lines", "conflicting"
    )
    return (
        verdicts.join(logged, "plant_code", "left")
        .selectExpr(
            "plant_code",
            "coalesce(logged, verdict) AS old_verdict",
            "coalesce(n_lines, 0) AS n_lines",
            "coalesce(conflicting, false) AS conflicting",
        )
        .filter(F.col("old_verdict").isin(UNDEFINED, PENDING))
    )


def to_current_verdicts(verdicts: DataFrame, run_date: date) -> DataFrame:
    """Convert new, non-pending verdicts to :func:`current_verdicts` rows with a null line id."""
    columns = {
        "line_id": F.lit(None).cast("bigint"),
        "date_attr": F.lit(run_date),
        "r2_text": format_score(F.col("r2")),
    }
    return verdicts.filter(F.col("verdict") != PENDING).withColumns(columns)
