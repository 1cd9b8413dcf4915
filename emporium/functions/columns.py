"""Column expressions shared by the models.

All are built-in Spark expressions, so they run inside whole-stage code
generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Characters after which a letter starts a new word in title case: white
# space and this punctuation. An apostrophe is deliberately not among them.
WORD_DELIMITERS = r"""[ \t\n\x0B\f\r!?@"^#$&~_,.:;+\-*%/|\\\[\](){}<>]"""

# Digit-led text (tested on the untrimmed value). Text holding a line break
# never counts, matching a pattern whose '.' stops at line ends.
DIGIT_LED = r"\A[0-9][^\r\n]*\z"

# ISO date, optionally followed by a space or 'T' and a time with up to six
# fraction digits. Anything else is not a timestamp for lenient reading.
ISO_TIMESTAMP = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
                 r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?\z")

# Integer text as accepted for integer columns of landed records.
INTEGER_TEXT = r"\A-?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fill_unknown(col: Column | str) -> Column:
    """NULL becomes 'Unknown'; every other value, '' included, stays."""
    return F.coalesce(_c(col), F.lit(UNKNOWN))


def is_digit_led(col: Column | str) -> Column:
    return _c(col).rlike(DIGIT_LED)


def clean_label(col: Column | str, then=None) -> Column:
    """NULL or digit-led text becomes 'Unknown'; anything else goes through ``then``."""
    c = _c(col)
    cleaned = then(c) if then is not None else c
    return F.when(c.isNull() | is_digit_led(c), F.lit(UNKNOWN)).otherwise(cleaned)


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_c(col))


def title_case(col: Column | str) -> Column:
    """Upper-case each letter that starts the text or follows a word delimiter.

    Every other letter is lower-cased. The text is cut right after each
    delimiter (a zero-width split), each piece's first character is
    upper-cased and the pieces are joined back.
    """
    pieces = F.split(F.lower(_c(col)), f"(?<={WORD_DELIMITERS})")
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capitalised, "")


def upper_code(col: Column | str) -> Column:
    return F.upper(trim_spaces(col))


def city_rule(col: Column | str) -> Column:
    return clean_label(col, lambda c: title_case(trim_spaces(c)))


def state_rule(col: Column | str) -> Column:
    return clean_label(col, upper_code)


def surrogate_key(col: Column | str) -> Column:
    """MD5 hex of the key's text (integers as decimal text); NULL stays NULL."""
    return F.md5(_c(col).cast("string"))


def lenient_timestamp(col: Column | str) -> Column:
    """ISO text naming a real calendar time gives that time; anything else NULL."""
    c = _c(col)
    return F.when(c.rlike(ISO_TIMESTAMP), c.try_cast("timestamp_ntz"))


def lenient_integer(col: Column | str) -> Column:
    """Numeric text rounded half away from zero; '', words and NULL give NULL."""
    return _c(col).try_cast("decimal(38,0)").try_cast("bigint")


def _strict(col: Column | str, parsed: Column, type_name: str) -> Column:
    """``parsed``, but a non-NULL value it cannot read fails the job.

    The failure is explicit, so it holds whether or not the session runs
    ANSI casts.
    """
    c = _c(col)
    failure = F.raise_error(F.concat(F.lit(f"cannot read as {type_name}: '"), c, F.lit("'")))
    return F.when(c.isNotNull() & parsed.isNull(), failure).otherwise(parsed)


def strict_integer(col: Column | str) -> Column:
    """Integer through decimal(38,0) (half away from zero); bad text fails the job."""
    return _strict(col, _c(col).try_cast("decimal(38,0)").try_cast("bigint"), "bigint")


def strict_money(col: Column | str) -> Column:
    """decimal(10,2), rounding half away from zero; bad text or overflow fails."""
    return _strict(col, _c(col).try_cast("decimal(10,2)"), "decimal(10,2)")


def strict_double(col: Column | str) -> Column:
    return _strict(col, _c(col).try_cast("double"), "double")


def strict_timestamp(col: Column | str) -> Column:
    return _strict(col, _c(col).try_cast("timestamp_ntz"), "timestamp_ntz")


def is_delivered(delivered: Column | str) -> Column:
    return _c(delivered).isNotNull()


def is_late(delivered: Column | str, estimated: Column | str) -> Column:
    """Delivered strictly after the estimate; false when either is missing."""
    return F.coalesce(_c(delivered) > _c(estimated), F.lit(False))


def delivery_days(purchased: Column | str, delivered: Column | str) -> Column:
    """Calendar days from purchase to delivery (23:59 to 00:01 next day is 1)."""
    return F.datediff(F.to_date(_c(delivered)), F.to_date(_c(purchased)))


def has_comment(message: Column | str) -> Column:
    """The message is neither NULL nor empty after trimming spaces."""
    return F.coalesce(trim_spaces(message) != F.lit(""), F.lit(False))


def month_text(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp; NULL stays NULL."""
    return F.date_format(_c(ts), "yyyy-MM")


def integer_text_or_null(col: Column | str) -> Column:
    """A bigint from integer text, NULL for anything else (including overflow)."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def ntz_literal(value) -> Column:
    """A wall-clock time as a ``timestamp_ntz`` literal, whatever the session time zone.

    A Python datetime literal is read in the session's zone; ISO text cast to
    ``timestamp_ntz`` is not.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def literal_like(value) -> Column:
    """A literal for comparing with a column of the value's own kind."""
    import datetime
    if isinstance(value, datetime.datetime):
        return ntz_literal(value)
    return F.lit(value)


EPOCH = "1970-01-01 00:00:00"


def epoch_seconds(col: Column | str) -> Column:
    """Seconds since 1970 of a ``timestamp_ntz``, with no time zone involved."""
    start = F.lit(EPOCH).cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, _c(col)) / 1e6
