"""Parse and format the ids, scores and fields of verdict logs and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = r"^[0-9]{1,18}\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Verdict log format: the line template, id list separator and placeholder for a missing score.
LOG_LINE = "loc_id : %s | plant_code : %s | R2 : %s | date_att: %s"
ID_SEPARATOR = ";"
NO_SCORE = "undefined"


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as an id, else null. A plain cast would accept padding."""
    return F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign and exponent, else null. Never returns NaN."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def extract_labelled_field(line: Column, position: int) -> Column:
    """Extract the value of the ``label : value`` field at a 1-based position in a ``|``-split line.

    The value ends at the next colon and is trimmed of spaces and tabs. Returns null if the field or
    its colon is missing. The label is not validated.
    """
    field = F.split_part(line, F.lit("|"), F.lit(position))
    return F.btrim(F.get(F.split(field, ":", 3), 1), F.lit(" \t"))


def join_ids(ids: Column, separator: str = ID_SEPARATOR) -> Column:
    """Join an array of ids into a delimited string, preserving order."""
    return F.array_join(ids.cast("array<string>"), separator)


def split_ids(text: Column) -> Column:
    """Split a delimited string into its valid ids, preserving order and duplicates."""
    return F.array_compact(F.transform(F.split(text, ID_SEPARATOR), parse_id))


def first_id(text: Column) -> Column:
    """Return the first id in a delimited string, or null if that entry is invalid."""
    return parse_id(F.substring_index(text, ID_SEPARATOR, 1))


def format_score(r2: Column) -> Column:
    """Format a score to four decimal places (round half to even), or ``NO_SCORE`` if null."""
    return F.coalesce(F.format_number(r2, 4), F.lit(NO_SCORE))


def format_log_line(
    loc_id: Column, plant_code: Column, r2: Column, run_date: Column
) -> Column:
    """Format a verdict log line, without a trailing newline."""
    date_str = F.coalesce(run_date.cast("string"), F.lit(""))
    return F.format_string(LOG_LINE, loc_id, plant_code, format_score(r2), date_str)


def replace_commas(text: Column) -> Column:
    """Replace each comma with a space."""
    return F.replace(text, F.lit(","), F.lit(" "))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark (U+FEFF), if present."""
    has_bom = text.startswith("\N{BYTE ORDER MARK}")
    return F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
