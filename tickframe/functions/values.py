"""Validation and arithmetic helpers for symbols, IDs, prices and sizes. None of them raises on invalid values."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUY = "BUY"
SELL = "SELL"
BASIS_POINTS = 10_000

_MAX_ID = 10**18 - 1
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def has_symbol() -> Column:
    """Return true unless the symbol is null or empty. Symbols are never trimmed or case-folded."""
    return F.col("symbol").isNotNull() & (F.col("symbol") != "")


def ascii_upper(text: Column | str) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def upper_case(text: Column | str) -> Column:
    """Convert text to uppercase. ASCII text bypasses Spark's Unicode case tables, which take seconds to load."""
    return F.when(F.octet_length(text) == F.length(text), ascii_upper(text)).otherwise(
        F.upper(text)
    )


def parse_bigint(text: Column | str) -> Column:
    """Parse a 64-bit integer in canonical form, returning null for any other text."""
    number = _to_column(text).try_cast("bigint")
    return F.when(number.cast("string") == _to_column(text), number)


def parse_id(text: Column | str) -> Column:
    """Parse an ID of 1 to 18 digits without leading zeros, returning null for any other text."""
    number = _to_column(text).try_cast("bigint")
    return F.when(
        number.between(0, _MAX_ID) & (number.cast("string") == _to_column(text)), number
    )


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    return F.abs(value) < float("inf")


def is_positive(value: Column | str) -> Column:
    """Return true for finite numbers greater than zero."""
    return (_to_column(value) > 0) & (_to_column(value) < float("inf"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for anything else, such as 'NaN', '1f' or ' 1'."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def is_priced_trade() -> Column:
    """Return true if a trade's price and quantity are both finite and positive."""
    return is_positive("price") & is_positive("quantity")


def notional() -> Column:
    """Return a trade's notional value in the quote currency."""
    return F.col("price") * F.col("quantity")


def side_volume(side: str) -> Column:
    """Sum the quantity for one taker side. Trades on any other side contribute zero."""
    return F.sum(F.when(F.col("side") == side, F.col("quantity")).otherwise(0.0))


def imbalance(buy_volume: Column | str, sell_volume: Column | str) -> Column:
    """Return the taker volume imbalance, from -1 (all sells) to 1 (all buys), or null if there is no volume."""
    return F.try_divide(
        _to_column(buy_volume) - _to_column(sell_volume),
        _to_column(buy_volume) + _to_column(sell_volume),
    )


def spread() -> Column:
    """Return a quote's bid-ask spread (ask minus bid)."""
    return F.col("ask_price") - F.col("bid_price")


def mid_price(prefix: str = "") -> Column:
    """Return the midpoint of a quote's bid and ask, with an optional column name ``prefix``."""
    return (F.col(f"{prefix}bid_price") + F.col(f"{prefix}ask_price")) / 2


def spread_bps() -> Column:
    """Return a quote's spread in basis points of its mid price."""
    return F.try_divide(
        2 * BASIS_POINTS * spread(), F.col("ask_price") + F.col("bid_price")
    )


def is_valid_quote() -> Column:
    """Return true if both prices are finite and ``0 < bid <= ask``."""
    return (
        is_positive("bid_price")
        & is_positive("ask_price")
        & (F.col("bid_price") <= F.col("ask_price"))
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each once per row.

    Predicate pushdown inlines a regular projection into every downstream filter that references it, so a message
    would be parsed many times. These filters cannot be pushed below a generator.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(
        *passthrough_columns,
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
