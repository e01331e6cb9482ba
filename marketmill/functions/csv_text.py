"""Parse CSV text stored in a column, for input whose schema is only known per row.

Fields may be enclosed in double quotes. Within a quoted field, a doubled quote is an escaped quote, and commas and
line breaks are literal. The patterns are possessive, so they use linear time and constant stack at any field length.
"""

_RECORD_PATTERN = r'(?:[^"\r\n]+|"[^"]*"?|\r(?!\n))++'
_FIELD_PATTERN = r'"?((?<=")(?:[^"]+|"")*+|[^,]*)"?,'


def strip_byte_order_mark(text: str) -> str:
    """Strip the byte order mark (BOM) that some editors add at the start of a UTF-8 file."""
    return rf"if(startswith({text}, '\uFEFF'), substring({text}, 2), {text})"


def records(text: str) -> str:
    """Split CSV text into an array of records on unquoted LF or CRLF, skipping empty lines."""
    return f"regexp_extract_all({strip_byte_order_mark(text)}, r'{_RECORD_PATTERN}', 0)"


def extract_first_record(text: str) -> str:
    """Extract the first record without splitting the rest; null if there are no records."""
    return f"regexp_substr({strip_byte_order_mark(text)}, r'{_RECORD_PATTERN}')"


def split_fields(record: str) -> str:
    """Split a record into an array of fields, stripping their enclosing quotes."""
    return f"regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN}', 1)"


def unescape(field: str) -> str:
    """Unescape doubled quotes in a field returned by :func:`split_fields`."""
    return f"""replace({field}, '""', '"')"""
