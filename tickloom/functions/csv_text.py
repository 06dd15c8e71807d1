"""SQL expressions for parsing raw CSV text when each file has its own header."""

from __future__ import annotations

BYTE_ORDER_MARK = "\ufeff"
QUOTED_TEXT = r'"([^"]*+(?:""[^"]*+)*+)"'
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def split_lines(content: str) -> str:
    """Split file content on LF or CRLF after stripping any leading byte-order mark. Null is treated as empty."""
    text = f"IF(startswith({content}, '{BYTE_ORDER_MARK}'), substring({content}, 2), coalesce({content}, ''))"
    return rf"split({text}, r'\r?\n')"


def split_fields(line: str) -> str:
    """Split a comma-separated record into unquoted fields."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), r'((?:{QUOTED_TEXT})?[^,]*),', 1)"
    )
    unescaped = f"""replace(regexp_extract(field, r'^{QUOTED_TEXT}', 1), '""', '"')"""
    unquoted = f"concat({unescaped}, regexp_replace(field, r'^{QUOTED_TEXT}', ''))"
    return f"""IF(contains({line}, '"'), transform({raw_fields}, field -> {unquoted}), split({line}, ','))"""


def parse_number(text: str) -> str:
    """Parse a decimal number with optional sign and exponent as a double. Any other input yields null."""
    return f"IF({text} RLIKE r'{DECIMAL_NUMBER}', try_cast({text} AS double), NULL)"


def parse_date(text: str) -> str:
    """Parse an ISO (2019-03-28) or US (3/28/2019) date. Other formats and invalid dates yield null."""
    return f"""try_cast(CASE
        WHEN {text} RLIKE r'{ISO_DATE}' THEN {text}
        WHEN {text} RLIKE r'{US_DATE}' THEN regexp_replace({text}, r'{US_DATE}', '$3-$1-$2')
    END AS date)"""
