"""Parsing feed lines into ticks, quarantining bad lines, and writing ticks
back out as lines.

A feed line is ``symbol,price,yyyy-MM-dd HH:mm:ss.<digits>``; see
:mod:`tickbars.functions.lines` for the two dialects.  Parsing works on batch
and streaming DataFrames alike: every step is a column expression in one
projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.functions.lines import (
    check_dialect,
    fields_ok,
    line_shape_ok,
    parsed_price,
    parsed_time,
    price_value,
    reject_reason,
    second_of,
    split_fields,
    tick_line,
    time_value,
)
from tickbars.functions.prices import is_finite_price


def _accepted(lines: DataFrame, dialect: str, value: str):
    """The parts of a parse, and whether the line is accepted.

    Acceptance is one regular expression over the line plus two conversions
    (price and calendar second), cheap enough to evaluate for every line; the
    per-field reasons are worked out only for the lines that fail."""
    check_dialect(dialect)
    fields = split_fields(F.col(value))
    price = price_value(fields)
    second = second_of(fields)
    ok = line_shape_ok(F.col(value), dialect) & is_finite_price(price) & second.isNotNull()
    return fields, price, second, ok


def line_outcome(lines: DataFrame, dialect: str = "fraction", value: str = "value") -> Column:
    """``good`` for a line that parses, ``skipped`` for one with the wrong number of
    fields, ``bad`` for any other."""
    fields, _, _, ok = _accepted(lines, dialect, value)
    return F.when(ok, "good").when(fields_ok(fields, dialect), "bad").otherwise("skipped")


def parse_ticks(
    lines: DataFrame,
    dialect: str = "fraction",
    value: str = "value",
    keep: tuple = ("recv_time",),
    bad_lines: str = "drop",
) -> DataFrame:
    """Typed ticks from the lines that parse.

    Bad lines give nothing.  With ``bad_lines="fail"`` only lines with the wrong number of
    fields do; any other bad line is an error that names the line.  Returns the ``keep``
    columns followed by ``symbol``, ``tx_time`` and ``price``.  The symbol is kept exactly
    as written."""
    if bad_lines not in ("drop", "fail"):
        raise ValueError(f"bad_lines must be 'drop' or 'fail', not {bad_lines!r}")
    fields, price, second, ok = _accepted(lines, dialect, value)
    if bad_lines == "fail":
        error = F.raise_error(F.concat(F.lit("bad feed line: "), F.col(value))).cast("boolean")
        ok = F.when(ok, True).when(fields_ok(fields, dialect), error).otherwise(False)
    return lines.where(ok).select(
        *keep,
        F.get(fields, 0).alias("symbol"),
        time_value(fields, second, dialect).alias("tx_time"),
        price.alias("price"),
    )


def parse_rejects(
    lines: DataFrame, dialect: str = "fraction", value: str = "value", keep: tuple = ("recv_time",)
) -> DataFrame:
    """The lines that do not parse, unchanged, each with ``reason``: the first
    failing check of ``fields``, ``symbol``, ``price`` and ``time``."""
    fields, _, _, ok = _accepted(lines, dialect, value)
    reason = reject_reason(fields, parsed_price(fields), parsed_time(fields, dialect), dialect)
    return lines.where(~ok).select(*keep, F.col(value), reason.alias("reason"))


def format_ticks(ticks: DataFrame, dialect: str = "fraction", keep: tuple = ("seq",)) -> DataFrame:
    """Feed lines for the ticks with a finite price: ``keep`` columns and
    ``value``.  Parsing ``value`` in the same dialect gives back the tick."""
    line = tick_line(F.col("symbol"), F.col("price"), F.col("tx_time"), dialect)
    return ticks.where(is_finite_price("price")).select(*keep, line.alias("value"))
