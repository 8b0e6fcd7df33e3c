"""Strict parsing of a single CSV line.

Spark's CSV reader is too lenient for imports: it skips blank lines, accepts stray quotes and
cannot distinguish an empty field (null) from a quoted empty field (empty string).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or has no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_fields(line: Column) -> Column:
    """Split into raw fields, keeping quotes; null for stray or unclosed quotes or invalid UTF-8."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return (
        F.when(~F.is_valid_utf8(line), None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(has_valid_quoting, fields)
    )


def field_text(field: Column) -> Column:
    """Unquote a raw field without trimming it; null if it is empty and unquoted."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
