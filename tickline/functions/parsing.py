"""Parsing quote documents: JSON text to variant, member lookup and the typed
reading of the string leaves (all leaf values in quote documents are text)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickline.schemas import PRICE

# Bar keys of intraday series look like 2026-03-16 16:00:00; daily keys like 2026-03-16.
# \z anchors at the very end, so a trailing newline does not pass.
BAR_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Plain decimal or scientific notation; words such as None, NaN or Infinity are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


BLANK_EDGE = r"^\s|\s\z"
AFTER_DOCUMENT = "#after the document#"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_document(text: Column | str) -> Column:
    """Parse JSON text into a variant; text that is not wholly one JSON value
    becomes null.  The parser stops after the first value and ignores the rest, so
    the text is read as the first element of an array whose last one must follow."""
    both = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{AFTER_DOCUMENT}"]')))
    # as the element of an array, the parsed value is used twice but made once
    return F.transform(F.array(both), lambda doc: F.when(
        F.try_variant_get(doc, "$[1]", "string") == AFTER_DOCUMENT, F.try_variant_get(doc, "$[0]", "variant")))[0]


def member_text(value: Column | str, key: str) -> Column:
    """The member ``key`` of a variant object as text (null when missing, JSON null,
    or when ``value`` is not an object).  Keys may hold dots and blanks."""
    return F.try_variant_get(_col(value), f'$["{key}"]', "string")


def bar_time(key: Column | str) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' key as wall-clock time; anything else is null."""
    key = _col(key)
    return F.when(key.rlike(BAR_KEY_PATTERN), key.try_cast("timestamp_ntz"))


def day_time(key: Column | str) -> Column:
    """A 'YYYY-MM-DD' key as midnight of that date; anything else is null."""
    key = _col(key)
    return F.when(key.rlike(DAY_KEY_PATTERN), key.try_cast("date").cast("timestamp_ntz"))


def price(text: Column | str) -> Column:
    """Decimal text rounded half up to 4 places; non-numbers, text with surrounding
    blanks and values beyond decimal(18,4) are null."""
    text = _col(text)
    return F.when(~text.rlike(BLANK_EDGE), text.try_cast(PRICE))


def whole_number(text: Column | str) -> Column:
    """Whole-number text as bigint; fractions such as 12.67 and text with
    surrounding blanks are null."""
    text = _col(text)
    return F.when(~text.rlike(BLANK_EDGE), text.try_cast("bigint"))


def number(text: Column | str) -> Column:
    """Numeric text as double; 'None', '-', empty and other words are null."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def strictly(typed: Column, text: Column | str, what: str) -> Column:
    """``typed`` when ``text`` is null or typed cleanly; otherwise fail the query
    with the offending text (the strict reading; works with ANSI mode off too)."""
    text = _col(text)
    message = F.concat(F.lit(f"cannot read {what} from text: "), text)
    return F.when(text.isNotNull() & typed.isNull(), F.raise_error(message)).otherwise(typed)
