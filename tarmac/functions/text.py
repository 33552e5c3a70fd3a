"""Column functions for delivered text lines: cleaning, splitting and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.rstrip() sees it: tab, LF, VT, FF, CR, the information separators
# U+001C..U+001F, space, NEL, NBSP, and the Unicode space, line and paragraph separators.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# Comma-separated fields with double-quoted text that may hold commas: split on commas that are
# followed by an even number of quotes.
_CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*\z)'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(line) -> Column:
    """The ingest cleaning: drop trailing white space, then every trailing comma, then every
    double quote. Quotes are deleted without being honoured, so a quoted comma becomes a
    separator."""
    c = F.rtrim(_col(line), F.lit(WHITE_SPACE))
    c = F.rtrim(c, F.lit(","))
    return F.replace(c, F.lit('"'), F.lit(""))


def clean_line_one_comma(line) -> Column:
    """The shell cleaning: drop one trailing comma (white space after it is kept, so a line
    ending in CR keeps its comma), then delete every double quote."""
    return F.replace(F.regexp_replace(_col(line), r",\z", ""), F.lit('"'), F.lit(""))


def split_fields(line) -> Column:
    """Split on every comma, keeping empty fields: 'a,,b,' has four fields, '' has one."""
    return F.split(_col(line), ",", -1)


def field_count(line) -> Column:
    return F.size(split_fields(line)).cast("int")


def first_field(line) -> Column:
    return F.substring_index(_col(line), ",", 1)


def split_csv(line) -> Column:
    """Split a CSV line whose double-quoted fields may contain commas; quotes are removed."""
    return F.transform(F.split(_col(line), _CSV_SEPARATOR, -1),
                       lambda f: F.regexp_replace(f, '"', ""))


def split_quoted(line) -> Column:
    """``split_csv`` for files that write a quote within quoted text as two quotes."""
    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(field, r'\A"|"\z', "")
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.transform(F.split(_col(line), _CSV_SEPARATOR, -1), unquote)


def utc_wall(ts) -> Column:
    """A timestamp as the wall-clock time in UTC (TIMESTAMP_NTZ), whatever the session zone."""
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_text(ts) -> Column:
    """A timestamp rendered as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return F.date_format(utc_wall(ts), "yyyy-MM-dd HH:mm:ss")


def csv_line(*cols: Column) -> Column:
    """Join fields with commas, unquoted, with a missing value as an empty field.
    Timestamps must already be rendered as text (see ``utc_text``)."""
    return F.array_join(F.array(*[c.cast("string") for c in cols]), ",", "")


def render_fields(df_columns: list[str], timestamp_columns: set[str]) -> list[Column]:
    """The columns of a record as text fields for ``csv_line``."""
    return [utc_text(c) if c in timestamp_columns else F.col(c) for c in df_columns]
