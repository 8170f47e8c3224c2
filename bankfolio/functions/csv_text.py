"""Column expressions for parsing CSV content stored in a string column.

`from_csv` tolerates malformed quoting and needs the schema up front. Delivered files use these
expressions instead, to detect malformed lines and map columns by each file's own header.
A field has no quotes or is fully quoted, with `""` escaping a quote; it never spans lines.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from bankfolio.functions.text import null_if_empty

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_HEADER = rf"\A{_BYTE_ORDER_MARK}?+(?:{_LINE_END})*+([^\n]*?)(?:{_LINE_END}|\z)"


def file_lines(content: Column) -> Column:
    """Split a file into lines, keeping empty ones and removing line endings and any leading BOM."""
    without_bom = when(content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2)))
    return split(without_bom.otherwise(content), _LINE_END)


def header_line(content: Column) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return regexp_extract(content, _HEADER, 1)


def is_broken(line: Column) -> Column:
    """Check whether a line has a quote that neither encloses a field nor is escaped within one."""
    return line.contains('"') & ~line.rlike(_LINE)


def split_csv_line(line: Column) -> Column:
    """Split a line into fields, preserving their quotes; null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), quoted_fields
    )


def field_value(field: Column) -> Column:
    """Unquote a field from `split_csv_line`; null if it is empty."""
    inner = substr(field, lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return null_if_empty(when(field.startswith('"'), unquoted).otherwise(field))
