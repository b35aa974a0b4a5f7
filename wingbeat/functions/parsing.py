"""Parse string columns, passed by name, into fields and typed values.

Malformed values become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats. Spark's casts also accept "1e3", "NaN" and "2008-3", which are invalid here.
_TYPE_PATTERNS = {
    "int": r"\A *[+-]?[0-9]+ *\z",
    "double": r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def parse_sql(text: str, type_name: str) -> str:
    """Return SQL that parses ``text`` as a ``string``, ``int``, ``double`` or ``date``."""
    if type_name == "string":
        return text
    return f"IF({text} RLIKE r'{_TYPE_PATTERNS[type_name]}', try_cast({text} AS {type_name}), NULL)"


def field_sql(fields: str, index: int) -> str:
    """Return SQL that selects the field at a zero-based index, or null if empty or missing."""
    return f"nullif(get({fields}, {index:d}), '')"


def to_int(text: str) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer. Overflow yields null."""
    return F.expr(parse_sql(text, "int"))


def to_number(text: str) -> Column:
    """Parse an integer or decimal string as a double."""
    return F.expr(parse_sql(text, "double"))


def to_day(text: str) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return F.expr(parse_sql(text, "date"))


def csv_cells(line: str) -> Column:
    """Split a quoted CSV line into a variable-length array of unquoted fields.

    Splitting on quotes yields alternating unquoted and quoted segments. Commas are delimiters only
    in unquoted segments, and an empty unquoted segment indicates an escaped (doubled) quote.
    The input contains no line breaks, so LF is safe as a temporary delimiter and CR as padding
    that keeps the first and last segments non-empty.
    """
    padding = F.lit("\r")

    def unquote(segment: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, segment)
            .when(segment == "", '"')
            .otherwise(F.replace(segment, F.lit(","), F.lit("\n")))
        )

    segments = F.transform(F.split(F.concat(padding, line, padding), '"'), unquote)
    return F.split(F.replace(F.array_join(segments, ""), padding), "\n")


def split_tsv_line(line: str) -> Column:
    """Split a line on tabs, treating quotes and backslashes as literal characters."""
    return F.split(line, "\t")
