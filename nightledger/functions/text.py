"""SQL expressions that parse raw text into typed values. Invalid text yields null, not an error."""

# The formats accepted in daily files. Year 0000 is not a valid year.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_FILE_DATE_PATTERN = "[0-9]{4}(?!0000)[0-9]{4}"
_AMOUNT_PATTERN = "-?[0-9]{1,15}(?:[,.][0-9]+)?"


def parse_date(text: str) -> str:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return f"IF({_matches(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def parse_time(text: str) -> str:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return f"IF({_matches(text, f'{_DATE_PATTERN} {_TIME_PATTERN}')}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_amount(text: str) -> str:
    """Parse the first space-separated token as an amount, with a decimal comma or point.

    Rounds half away from zero: ``' 7,125 RUB'`` becomes 7.13.
    """
    token = rf"regexp_extract({text}, r'^ *({_AMOUNT_PATTERN})(?: |\z)')"
    return f"try_cast(replace({token}, ',', '.') AS DECIMAL(18, 2))"


def file_feed(name: str) -> str:
    """Extract the feed from a ``<feed>_[<more>_]<ddMMyyyy>.<ext>`` file name."""
    return f"substring_index({name}, '_', 1)"


def file_date(name: str) -> str:
    """Extract the business date, at midnight, from a ``<feed>_[<more>_]<ddMMyyyy>.<ext>`` name."""
    digits = f"substring_index(substring_index({name}, '_', -1), '.', 1)"
    iso_date = f"concat_ws('-', substr({digits}, 5), substr({digits}, 3, 2), substr({digits}, 1, 2))"
    has_date = f"contains({name}, '_') AND {_matches(digits, _FILE_DATE_PATTERN)}"
    return f"IF({has_date}, CAST(try_cast({iso_date} AS DATE) AS TIMESTAMP_NTZ), NULL)"


def field(array: str, index: int) -> str:
    """Get a string array element by zero-based index, or null if it is missing or empty."""
    return f"nullif(get({array}, {index}), '')"


def full_name(*parts: str) -> str:
    """Join name parts with spaces. A null part becomes an empty string and keeps its separator."""
    coalesced_parts = ", ".join(f"coalesce({part}, '')" for part in parts)
    return f"concat_ws(' ', {coalesced_parts})"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'^{pattern}\z'"
