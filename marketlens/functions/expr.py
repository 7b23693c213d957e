"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Order statuses that count as a sale in every revenue and customer figure.
SOLD_STATUSES = ("delivered", "shipped", "approved")

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sold(status: str | Column = "order_status") -> Column:
    return col_of(status).isin(*SOLD_STATUSES)


def flag(cond: Column) -> Column:
    """A boolean that is never null: a comparison with a missing value is false."""
    return F.coalesce(cond, F.lit(False))


def percent_of(part: str | Column, whole: str | Column) -> Column:
    """``part x 100 / whole`` rounded half up to two decimals, exactly.

    Both sides are non-negative counts. The rounding is done on integers,
    so there is no binary floating error at the half-cent boundary.
    Null when ``whole`` is 0 or null.
    """
    p = col_of(part).cast("long")
    w = col_of(whole).cast("long")
    hundredths = F.floor((p * 20000 + w) / (w * 2))
    return F.when(w > 0, hundredths / F.lit(100.0))


def ratio_percent(part: str | Column, whole: str | Column) -> Column:
    """Unrounded ``part x 100 / whole`` as a double, null when whole is 0 or null."""
    return F.try_divide(col_of(part).cast("double") * 100.0, col_of(whole).cast("double"))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Half-up rounding (Spark's ``round``); decimals round exactly."""
    return F.round(col_of(c), scale)


def decimal_growth_percent(current: str | Column, previous: str | Column) -> Column:
    """(current - previous) / previous x 100 on exact decimals, half up to 2 places, as double."""
    cur = col_of(current)
    prev = col_of(previous)
    growth = F.round((cur - prev) * 100 / prev, 2)
    return F.when(prev.isNotNull() & (prev != 0), growth.cast("double"))


def money_sum(c: str | Column, precision: int = 20) -> Column:
    """Exact decimal sum of a money column, typed ``decimal(precision,2)``."""
    return F.sum(col_of(c)).cast(f"decimal({precision},2)")


def decimal_mean(c: str | Column) -> Column:
    """Mean of non-null decimal values as a double: sum / count, not Spark's 6-place decimal avg."""
    return F.try_divide(F.sum(col_of(c)).cast("double"), F.count(col_of(c)).cast("double"))


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(col_of(ts)), "month")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both month starts)."""
    a, b = col_of(later), col_of(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def _wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds since 1970 as the clock shows them, whatever the session's time zone."""
    t = col_of(ts).cast("timestamp_ntz")
    of_day = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return F.unix_date(t.cast("date")).cast("long") * 86_400_000_000 + of_day


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed 24-hour periods from start to end, rounded down (also when negative)."""
    micros = _wall_clock_micros(end) - _wall_clock_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def fractional_days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed time from start to end in fractional days."""
    return (_wall_clock_micros(end) - _wall_clock_micros(start)) / F.lit(86_400_000_000.0)


def type_name(dt: T.DataType) -> str:
    """Spark's own short name of a type: 'string', 'int', 'decimal(10,2)', 'timestamp_ntz'."""
    return dt.simpleString()


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def nan_to_null(c: Column, dt: T.DataType) -> Column:
    """Floating NaN counts as missing, as in the table profiles."""
    if isinstance(dt, FLOATING_TYPES):
        return F.when(~F.isnan(c), c)
    return c


def distinct_rows(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Exact repeated rows reduced to one, nulls equal.

    With ``partition_keys`` the rows are first hash-partitioned on those keys:
    a key that is part of the row also separates distinct rows, so the
    de-duplication runs inside the partitions and a following join or
    aggregation on the same keys reuses the partitioning instead of
    shuffling the table a second time.
    """
    if partition_keys:
        df = df.repartition(*partition_keys)
    return df.dropDuplicates()
