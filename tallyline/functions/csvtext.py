"""CSV text handling inside Spark expressions.

Report responses arrive as whole CSV documents in one text field.  These
expressions split such a document into records and records into fields with
Java regular expressions, so the work stays in the JVM and runs in parallel
over pages.  Quoting follows RFC 4180 as the report service writes it: a field
with a comma, line break or leading quote is wrapped in double quotes with
inner quotes doubled; a quote inside an unquoted field is a plain character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: an optional quoted part (doubled quotes inside), then any
# unquoted run, in which a carriage return without a line feed is a plain
# character.  Possessive quantifiers keep matching linear on long pages.
FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'

# One record and its line end, as group 1 and the rest: fields separated by
# commas.  Line ends inside quotes belong to the field; a blank line is a record
# with one empty field.
RECORD = r"(?!\z)(" + FIELD + r"(?:," + FIELD + r")*+)(?:\r?\n|\z)"

# A field after its comma.  Fields are matched on a record with one comma
# put in front, so every match holds at least its comma and an empty first
# field is never an empty match (which the matcher would step over).
_FIELD_AFTER_COMMA = r",(" + FIELD + r")"

# A quoted field: its quoted body and whatever follows the closing quote.
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def first_line(text: Column | str) -> Column:
    """Text up to the first ``\\n`` or ``\\r\\n`` (the header of a payload)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(text, r"^([^\n]*?)\r?(?:\n|\z)", 1)


def split_records(text: Column | str) -> Column:
    """Array of the CSV records of a document, header included, line ends removed."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(text, F.lit(RECORD), 1)


def split_fields(record: Column | str) -> Column:
    """Array of a record's raw fields, still quoted."""
    record = F.col(record) if isinstance(record, str) else record
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1)


def unquote_field(raw: Column) -> Column:
    """Field value: quotes removed, doubled quotes made single; empty -> NULL."""
    body = F.regexp_extract(raw, _QUOTED, 1)
    tail = F.regexp_extract(raw, _QUOTED, 2)
    quoted = F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)
    value = F.when(F.startswith(raw, F.lit('"')), quoted).otherwise(raw)
    return F.when(value != "", value)


def quote_field(value: Column | str) -> Column:
    """Render one value as a CSV field.

    Wrapped in double quotes, inner quotes doubled, only when the text holds a
    comma, double quote, carriage return or line feed; NULL is an empty field;
    nothing is trimmed.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    needs_quotes = text.rlike(r'[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))
