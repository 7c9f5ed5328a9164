"""Text forms of a tick: ``symbol,price,yyyy-MM-dd HH:mm:ss.<digits>``.

Two dialects read the digits after the dot differently:

* ``"fraction"``: a decimal fraction of a second, so ``.5`` is 500 ms and
  ``.123000`` is 123 ms.  Exactly three fields.
* ``"millis"``: a whole number of milliseconds added to the second, so ``.5``
  is 5 ms and ``.123000`` is 123 000 ms.  Fields after the third are ignored.

All checks are column expressions, so parsing runs inside generated code on
the executors, in batch and in streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickbars.functions.prices import is_finite_price

DIALECTS = ("fraction", "millis")

# An ASCII decimal number: optional sign, digits, optional fraction, optional exponent.
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A second-precision time, a dot and one to six digits, nothing around it.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}\z"
# A whole line of each dialect: a non-empty symbol, a price padded with spaces
# at most, and the time; the millisecond dialect allows more fields after it.
_LINE_BODY = (
    r"^[^,]+,[ ]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ ]*,"
    r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"
)
LINE_PATTERNS = {"fraction": "(?s)" + _LINE_BODY + r"\z", "millis": "(?s)" + _LINE_BODY + r"(,.*)?\z"}
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"
MICRO_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

REASONS = ("fields", "symbol", "price", "time")


def check_dialect(dialect: str) -> None:
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")


def split_fields(value: Column) -> Column:
    """The comma-separated fields of a line; no quoting, empty fields kept."""
    return F.split(value, ",", -1)


def fields_ok(fields: Column, dialect: str) -> Column:
    n = F.size(fields)
    return n == 3 if dialect == "fraction" else n >= 3


def price_text(fields: Column) -> Column:
    return F.trim(F.get(fields, 1))


def line_shape_ok(value: Column, dialect: str) -> Column:
    """One regular expression over the whole line: field count, a non-empty
    symbol, the price's form and the time's layout."""
    return value.rlike(LINE_PATTERNS[dialect])


def price_value(fields: Column) -> Column:
    """The price field as a double, without checks."""
    return price_text(fields).try_cast("double")


def second_of(fields: Column) -> Column:
    """The whole second of the time field, or null if it is no real calendar
    time."""
    return F.try_to_timestamp(F.substring(F.get(fields, 2), 1, 19), F.lit(SECOND_FORMAT))


def time_value(fields: Column, second: Column, dialect: str) -> Column:
    """The trade time from the whole second and the digits after the dot."""
    digits = F.substring(F.get(fields, 2), 21, 6)
    if dialect == "fraction":
        extra = F.rpad(digits, 6, "0").cast("long")
    else:
        extra = digits.cast("long") * F.lit(1000)
    return F.timestamp_micros(F.unix_micros(second) + extra)


def parsed_price(fields: Column) -> Column:
    """The price as a double, or null unless it is a finite ASCII decimal."""
    text = price_text(fields)
    value = text.try_cast("double")
    return F.when(text.rlike(PRICE_PATTERN) & is_finite_price(value), value)


def parsed_time(fields: Column, dialect: str) -> Column:
    """The trade time, or null unless the field is a real calendar time in the
    exact layout."""
    text = F.get(fields, 2)
    second = F.try_to_timestamp(F.substring(text, 1, 19), F.lit(SECOND_FORMAT))
    digits = F.substring(text, 21, 6)
    if dialect == "fraction":
        extra = F.rpad(digits, 6, "0").cast("long")
    else:
        extra = digits.cast("long") * F.lit(1000)
    when_ok = text.rlike(TIME_PATTERN) & second.isNotNull()
    return F.when(when_ok, F.timestamp_micros(F.unix_micros(second) + extra))


def reject_reason(fields: Column, price: Column, tx_time: Column, dialect: str) -> Column:
    """The first failing check, or null for a line that parses."""
    return (
        F.when(~fields_ok(fields, dialect), F.lit("fields"))
        .when(F.get(fields, 0) == F.lit(""), F.lit("symbol"))
        .when(price.isNull(), F.lit("price"))
        .when(tx_time.isNull(), F.lit("time"))
    )


def _spelled_out(text: Column) -> Column:
    """A number written with an exponent (``-1.25E-7``) in plain digits, however
    large or small it is."""
    sign = F.when(text.startswith("-"), "-").otherwise("")
    mantissa = F.regexp_replace(F.substring_index(text, "E", 1), r"[-.]", "")
    digits = F.regexp_replace(mantissa, r"0+$", "")
    # how many digits stand before the decimal point
    point = F.substring_index(text, "E", -1).cast("int") + 1
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, n)))
    )
    return F.concat(sign, plain)


def price_to_text(price: Column) -> Column:
    """A price without exponent: whole numbers as integers (``12``), others
    with the digits of the shortest decimal that reads back as the same
    double (``253.54``)."""
    shortest = price.cast("string")
    whole = (price % F.lit(1.0)) == F.lit(0.0)
    # Spark writes very large or small doubles with an exponent; spell those out.
    return (
        F.when(whole & (F.abs(price) < F.lit(1e18)), price.cast("long").cast("string"))
        .when(shortest.contains("E"), _spelled_out(shortest))
        .otherwise(shortest)
    )


def time_to_text(tx_time: Column, dialect: str) -> Column:
    """The trade time as the feed writes it."""
    if dialect == "fraction":
        return F.date_format(tx_time, MICRO_FORMAT)
    millis = F.floor(F.pmod(F.unix_micros(tx_time), F.lit(1_000_000)) / F.lit(1000))
    return F.concat(F.date_format(tx_time, SECOND_FORMAT), F.lit("."), millis.cast("string"))


def tick_line(symbol: Column, price: Column, tx_time: Column, dialect: str) -> Column:
    """``symbol,price,time`` with no spaces."""
    check_dialect(dialect)
    return F.concat_ws(",", symbol, price_to_text(price), time_to_text(tx_time, dialect))
