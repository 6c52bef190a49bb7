"""Built-in column expressions for the warehouse (no Python UDFs).

All of them stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType, TimestampType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_of(c, dtype: DataType | None = None) -> Column:
    """A value as canonical text: dates ``yyyy-MM-dd``, timestamps
    ``yyyy-MM-dd HH:mm:ss``, decimals with all their scale digits, integers
    plain. NULL stays NULL (callers decide how to show it)."""
    c = _col(c)
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def fingerprint(*cols, dtypes: list[DataType] | None = None) -> Column:
    """Lower-case hex MD5 of the values as text, NULL as empty text, joined
    without a separator.

    This is the change fingerprint (``record_hash``) of the staging tables.
    It does not separate fields, so ``('ab','c')`` and ``('a','bc')`` collide;
    history tracking compares the values themselves unless asked otherwise.
    """
    dtypes = dtypes or [None] * len(cols)
    parts = [F.coalesce(text_of(c, t), F.lit("")) for c, t in zip(cols, dtypes)]
    return F.md5(F.concat(*parts)) if parts else F.md5(F.lit(""))


def mask_sha256(c, salt: str | None = None) -> Column:
    """Replace a sensitive value by the hex SHA-256 of its text.

    Without a salt a three-digit code is reversible by trying 1,000 values;
    pass a secret ``salt`` for real protection.
    """
    text = _col(c).cast("string")
    if salt:
        text = F.concat(F.lit(salt), text)
    return F.sha2(text, 256)


def concat_address(*parts, sep: str = ",") -> Column:
    """Join parts with ``sep`` skipping NULLs; all NULL gives empty text."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def trim_spaces(c) -> Column:
    """Strip outer space characters only; tabs and other blanks stay."""
    return F.trim(_col(c))


def strict_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in exactly ``fmt`` gives its date; anything else gives NULL."""
    return F.try_to_date(_col(c), fmt)


def decode_label(c, mapping: dict[str, str], default: str) -> Column:
    """Map exact code values to labels, anything else to ``default``."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = (F.when(c == code, label) if expr is None else expr.when(c == code, label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def net_balance(balance, outflow, dtype: DecimalType = DecimalType(20, 2)) -> Column:
    """Balance minus outflow, or the balance when there is no outflow."""
    b, o = _col(balance), _col(outflow)
    return F.coalesce(b - o, b).cast(dtype)


def padded_code(prefix: str, ordinal, width: int = 2) -> Column:
    """``prefix`` + ordinal left-padded with zeros to at least ``width`` digits.

    Longer ordinals are kept whole (``SD100``), never truncated.
    """
    n = _col(ordinal).cast("string")
    return F.concat(F.lit(prefix), F.when(F.length(n) >= width, n).otherwise(F.lpad(n, width, "0")))


def prefixed_code(prefix: str, ordinal) -> Column:
    """``prefix`` + ordinal without padding (``CT0`` + 10 gives ``CT010``)."""
    return F.concat(F.lit(prefix), _col(ordinal).cast("string"))


def spread_key(key, by) -> Column:
    """A join key whose NULLs differ from row to row.

    An outer join sends all rows with a NULL key to one task, though they match
    nothing. Here they get a stand-in made from ``by`` that no real key equals.
    """
    return F.coalesce(_col(key), F.concat(F.lit("\0no key "), F.xxhash64(_col(by)).cast("string")))


def run_date(value: str | dt.date | None = None) -> Column:
    """The business date of a run: the given date, otherwise today."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
