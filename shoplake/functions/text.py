"""String parsing and normalization for tracker data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its trailing comma: either quoted text with quotes escaped by doubling, or text without commas.
_CSV_FIELD = r'((?:"[^"]*+")++|[^,]*+),'
_QUOTED = r'(?s)\A"(.*)"\z'
_HOST = r"\A(?:https?://)?+(?:www\.)?+([^/?#:]*+)"


def csv_fields(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array, removing enclosing quotes."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def normalized_label(text: Column) -> Column:
    """Trim and lowercase `text`, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def referrer_host(referrer: Column) -> Column:
    """Extract the lowercase host from a URL, without the `www.` prefix. The scheme is optional."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(referrer)), _HOST, 1), F.lit(""))


def error_code(message: Column) -> Column:
    """Extract the part of an error message before the first colon."""
    return F.substring_index(message, ":", 1)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(_QUOTED), unquoted).otherwise(field)
