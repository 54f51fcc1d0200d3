"""Column expressions that clean and type raw text fields.

Every function maps Columns to a Column and stays inside Spark's generated
code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

# White space as Python's str.isspace understands it: ASCII controls 9-13 and
# 28-31, the space, NEL, no-break space, Ogham space, the en/em space block
# (U+2000 to U+200A), line and paragraph separators, narrow no-break, medium
# math and ideographic spaces. Raw files pad values with tabs, newlines and
# no-break spaces, which Spark's own trim() would leave in place.
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# Lower-case hexadecimal identifiers: 32 plain digits or the dashed 8-4-4-4-12 form.
HEX32_PATTERN = r"^[0-9a-f]{32}$"
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

# Defaults written in place of missing text (customer and seller files).
UNKNOWN_CITY = "UNKNOWN_CITY"
UNKNOWN_STATE = "unknown_state"
UNKNOWN_CATEGORY = "unknown"

MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_id(c: Column | str) -> Column:
    """An identifier in half the bytes, for shuffles: 32 hexadecimal digits as the 16 bytes that they spell.

    Any other text follows 17 zero bytes, so different identifiers stay different. :func:`full_id` undoes it.
    """
    text = _col(c)
    return (F.when((F.length(text) == 32) & text.rlike(HEX32_PATTERN), F.unhex(text))
            .otherwise(F.concat(F.lit(bytes(17)), text.cast("binary"))))


def full_id(c: Column | str) -> Column:
    """The text of an identifier that :func:`compact_id` shortened."""
    packed = _col(c)
    return (F.when(F.octet_length(packed) == 16, F.lower(F.hex(packed)))
            .otherwise(F.substring(packed, 18, 2**31 - 1).cast("string")))


def strip_ws(c: Column | str) -> Column:
    """Remove white space (tabs, newlines, no-break spaces...) at both ends.

    ``btrim`` with an explicit character set: plain string code inside
    whole-stage codegen, with no regular expression per value.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_text(c: Column | str, trim: bool = True, case: str | None = None) -> Column:
    """Trim both ends and optionally change case to ``"upper"`` or ``"lower"``."""
    out = strip_ws(c) if trim else _col(c)
    if case == "upper":
        out = F.upper(out)
    elif case == "lower":
        out = F.lower(out)
    elif case is not None:
        raise ValueError(f"case must be 'upper', 'lower' or None, not {case!r}")
    return out


def normalize_id(c: Column | str) -> Column:
    """Trimmed, lower-cased identifier; null when missing or empty after trimming."""
    v = F.lower(strip_ws(c))
    return F.when(v != "", v)


def is_blank(c: Column | str) -> Column:
    """True when the value is null or only white space."""
    return _col(c).isNull() | (strip_ws(c) == "")


def fill_blank(c: Column | str, default: str) -> Column:
    """Replace null or blank text with ``default``."""
    return F.when(is_blank(c), F.lit(default)).otherwise(_col(c))


def fill_null(c: Column | str, default: str) -> Column:
    """Replace a null with ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def clean_label(c: Column | str, case: str, default: str) -> Column:
    """Trim and re-case a descriptive label, or ``default`` when null or blank."""
    return F.when(is_blank(c), F.lit(default)).otherwise(normalize_text(c, case=case))


def parse_amount(c: Column | str) -> Column:
    """Money from text: the leading number of the trimmed text, rounded to cents.

    ``70.00abc`` gives 70.00 and ``13,99`` gives 13.00; text without a leading
    digit (``n/a``, ``-5``) gives null, so negative amounts are rejected, while
    zero stays. Half-up rounding to cents depends on the third decimal only,
    so at most three decimals are read, which keeps the cast exact.
    """
    digits = F.regexp_extract(strip_ws(c), r"^(\d+(?:\.\d{1,3})?)", 1)
    number = F.when(digits != "", digits).try_cast(DecimalType(38, 3))
    return F.round(number, 2).try_cast(MONEY)


def parse_int(c: Column | str) -> Column:
    """Trimmed text as an integer; null unless it is an optional sign and digits."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast(IntegerType()))


def clean_date(c: Column | str) -> Column:
    """The date in the first ten characters of the trimmed text, as yyyy-MM-dd.

    Time parts are dropped; blank, malformed or impossible dates give null.
    """
    head = F.substring(strip_ws(c), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def validate_id(c: Column | str, patterns: tuple[str, ...] = (HEX32_PATTERN, UUID_PATTERN)) -> Column:
    """The identifier when it matches one of ``patterns``, else null."""
    v = _col(c)
    ok = None
    for p in patterns:
        ok = v.rlike(p) if ok is None else ok | v.rlike(p)
    return F.when(ok, v)


def line_total(price: Column | str, freight: Column | str) -> Column:
    """Item price plus freight as money; null when either is null."""
    return (_col(price) + _col(freight)).cast(MONEY)


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month (1-12) and day of month of a date."""
    d = _col(c)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def date_names(c: Column | str) -> dict[str, Column]:
    """Full English month and weekday names of a date."""
    d = _col(c)
    return {"month_name": F.date_format(d, "MMMM"), "weekday": F.date_format(d, "EEEE")}


def delivery_days(delivered: Column | str, purchased: Column | str) -> Column:
    """Whole days from purchase to delivery; null if either date is missing."""
    return F.datediff(_col(delivered), _col(purchased))


def late_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """Delivered strictly after the estimate; false (not null) when a date is missing."""
    return F.coalesce(_col(delivered) > _col(estimated), F.lit(False))


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """``YYYY-MM`` label of a year and month."""
    return F.format_string("%d-%02d", _col(year), _col(month))
