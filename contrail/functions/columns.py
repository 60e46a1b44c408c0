"""Column expressions for parsing and decoding raw report fields.

Everything here returns a ``Column`` built from Spark built-ins, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Clock format of the on-time report's flight date, e.g. "3/7/2025 12:00:00 AM".
US_DATETIME_FORMAT = "M/d/yyyy h:mm:ss a"
# Format of a weather report time, e.g. "2025-03-07T08:52:00".
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
# A packed field part that decodes: an optional sign followed by decimal digits.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def flag_to_bool(c: ColumnOrName) -> Column:
    """A 1.0 / 0.0 indicator as boolean; NULL, NaN and any other value give NULL."""
    c = _col(c)
    return F.when(c == 1.0, F.lit(True)).when(c == 0.0, F.lit(False))


def parse_us_date(c: ColumnOrName, fmt: str = US_DATETIME_FORMAT) -> Column:
    """Date of a 12-hour US timestamp text; text in any other form gives NULL."""
    return F.to_date(F.try_to_timestamp(_col(c), F.lit(fmt)))


def parse_iso_timestamp(c: ColumnOrName, fmt: str = ISO_SECONDS_FORMAT) -> Column:
    """Zone-free timestamp of text read strictly in ``fmt``; anything else gives NULL.

    The strict parser decides validity; the value itself comes from a zone-free cast so
    that the session time zone never shifts it.
    """
    c = _col(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), c.try_cast("timestamp_ntz"))


def make_date_safe(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Date from calendar parts; impossible combinations give NULL instead of failing."""
    zero = F.lit(0)
    return F.to_date(F.try_make_timestamp_ntz(_col(year), _col(month), _col(day), zero, zero, zero))


def packed_part(c: ColumnOrName, index: int) -> Column:
    """Part ``index`` (from 0) of comma-packed text; absent parts give NULL."""
    return F.get(F.split(_col(c), ","), index)


def whole_number(c: ColumnOrName) -> Column:
    """A signed decimal integer text as double; empty, NULL or anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), c.try_cast("double"))


def round_one_decimal(x: ColumnOrName) -> Column:
    """Round a double to one decimal by its exact binary value, exact ties to even.

    ``u = 8x + 2x`` is the double nearest to ``10x`` (both terms are exact) and
    ``e = 2x - (u - 8x)`` is the rounding error of that sum, so ``10x == u + e`` exactly.
    Only when ``u`` lands on a half can the error decide the direction; otherwise ``rint``
    (half to even) on ``u`` is already the correctly rounded integer.
    """
    x = _col(x)
    eight = x * 8.0
    two = x * 2.0
    u = eight + two
    e = two - (u - eight)
    on_half = (u - F.floor(u)) == 0.5
    rounded = (
        F.when(on_half & (e > 0), F.ceil(u).cast("double"))
        .when(on_half & (e < 0), F.floor(u).cast("double"))
        .otherwise(F.rint(u))
    )
    return rounded / 10.0


def decode_temperature(c: ColumnOrName) -> Column:
    """Air temperature in degrees C: part 0 of the packed field, in tenths."""
    return whole_number(packed_part(c, 0)) / 10.0


def decode_wind_speed(c: ColumnOrName, factor: float = 3.6) -> Column:
    """Wind speed: part 3 of the packed field times ``factor``, to one decimal.

    The default factor reads the stored number as metres per second and converts it to
    km/h, which is how the delay features have always been computed; pass ``0.36`` to
    honour the tenths-of-m/s unit of the surface format.
    """
    return round_one_decimal(whole_number(packed_part(c, 3)) * factor)


def decode_visibility(c: ColumnOrName) -> Column:
    """Visibility in km: part 0 of the packed field in metres, to one decimal."""
    return round_one_decimal(whole_number(packed_part(c, 0)) / 1000.0)


def hhmm_to_hour(c: ColumnOrName) -> Column:
    """Hour of an hhmm clock integer by integer division (toward zero); 2400 gives 24."""
    return (_col(c) / 100).cast("int")


def station_key(c: ColumnOrName, prefix: str = "K") -> Column:
    """Weather station code of an airport code: the prefix followed by the code."""
    return F.concat_ws("", F.lit(prefix), _col(c))


def threshold_flag(c: ColumnOrName, threshold: float = 15.0) -> Column:
    """1 when strictly above ``threshold``; otherwise, NULL and NaN included, 0."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c > threshold), F.lit(1)).otherwise(F.lit(0))


def clip_upper(c: ColumnOrName, upper: float) -> Column:
    """Cap values above ``upper``; NULL stays NULL."""
    c = _col(c)
    return F.when(c > upper, F.lit(upper)).otherwise(c)
