"""Scalar column functions for survey cleaning, recoding and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "DECIMAL_PATTERN", "TIME_FORMAT", "WAVE_COLUMN_PATTERN", "ELECTION_WAVES", "PERIOD_WEIGHTS",
    "col_of", "blank_to_null", "age_number", "decimal_or_null", "parse_time", "is_bad_time",
    "seconds_between", "wave_period", "map_values", "period_weight", "hash_uniform",
    "safe_ratio", "wave_stem", "wave_number", "wave_stem_v1", "wave_number_v1",
    "first_w_stem", "scale_0_10", "left_right_number", "row_sum", "normalize_label",
]

# A plain decimal number: optional sign, digits with an optional fraction. No exponent,
# no "1d"-style suffix, no infinity; text such as '', '-', '<1', '34*' or 'n/a' is not one.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Interview times are stored as text in this layout, with no zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# A wide-panel wave column ends in 'W' and a wave number 1 to 25 with no leading zero.
WAVE_COLUMN_PATTERN = r"^(.*)W([1-9]|1[0-9]|2[0-5])$"

# Panel waves fielded just before each general election: (lower bound exclusive,
# upper bound inclusive or None for open-ended, election year).
ELECTION_WAVES = [(4, 5, 2015), (11, 12, 2017), (16, 17, 2019), (24, None, 2024)]

# Training weight of each past election period; any other period weighs 1.
PERIOD_WEIGHTS = {2015: 5.0, 2017: 8.0, 2019: 10.0}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Exactly '' becomes null; no trimming, so ' ' stays."""
    c = col_of(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def age_number(c: str | Column) -> Column:
    """Panel age text to a number: '85+' is top-coded 86 and 'Under 18' bottom-coded 17;
    text made only of ASCII digits is its value; anything else is null."""
    c = col_of(c)
    return (F.when(c == F.lit("85+"), F.lit(86.0))
            .when(c == F.lit("Under 18"), F.lit(17.0))
            .when(c.rlike(r"^[0-9]+\z"), c.cast("double"))
            .otherwise(F.lit(None).cast("double")))


def decimal_or_null(c: str | Column, trim: bool = False) -> Column:
    """Text read as a decimal number, or null when it is not one."""
    c = col_of(c)
    text = F.trim(c) if trim else c
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double")).otherwise(F.lit(None).cast("double"))


def parse_time(c: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """Zone-less timestamp from text; null when the text is null or not a valid time.

    ``try_to_timestamp`` only validates; the value itself comes from
    ``to_timestamp_ntz`` so no session time zone or daylight-saving gap can shift it.
    """
    c = col_of(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))


def is_bad_time(c: str | Column, fmt: str = TIME_FORMAT) -> Column:
    """True for non-null text that is not a valid time in ``fmt``."""
    c = col_of(c)
    return c.isNotNull() & F.try_to_timestamp(c, F.lit(fmt)).isNull()


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end precedes start."""
    return F.timestamp_diff("SECOND", col_of(start), col_of(end))


def wave_period(wave: str | Column, ranges: Iterable[tuple] = ELECTION_WAVES) -> Column:
    """Election period of a wave, or null for waves outside every range."""
    wave = col_of(wave)
    out = None
    for low, high, period in ranges:
        cond = wave > F.lit(low)
        if high is not None:
            cond = cond & (wave <= F.lit(high))
        out = F.when(cond, F.lit(period)) if out is None else out.when(cond, F.lit(period))
    return out.otherwise(F.lit(None).cast("int"))


def map_values(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Literal recode: each key maps to its value, anything else to ``default``."""
    c = col_of(c)
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else out.when(c == F.lit(key), F.lit(value))
    return out.otherwise(F.lit(default))


def period_weight(period: str | Column, weights: Mapping = PERIOD_WEIGHTS, default: float = 1.0) -> Column:
    return map_values(period, weights, default).cast("double")


def hash_uniform(seed, *key_cols: str | Column) -> Column:
    """A uniform draw in (0, 1) that depends only on the seed and the row key.

    u = (first 13 hex digits of md5('<seed>:<key>') + 0.5) / 2^52, where a compound key
    joins its parts with '|'. Partitioning, row order and cluster size cannot change it.
    """
    key = F.concat_ws("|", *[col_of(k).cast("string") for k in key_cols])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    top = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (top + F.lit(0.5)) / F.lit(float(2 ** 52))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when either is null or den is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def wave_stem(name: str | Column) -> Column:
    """Stem of a wave column name: the name without its 'W<wave>' suffix."""
    return F.regexp_extract(col_of(name), WAVE_COLUMN_PATTERN, 1)


def wave_number(name: str | Column) -> Column:
    return F.regexp_extract(col_of(name), WAVE_COLUMN_PATTERN, 2).cast("int")


def wave_stem_v1(name: str | Column) -> Column:
    """Older naming rule: drop the last two characters, then delete every capital 'W'."""
    name = col_of(name)
    return F.regexp_replace(F.substring(name, F.lit(1), F.length(name) - F.lit(2)), "W", "")


def wave_number_v1(name: str | Column) -> Column:
    """Older naming rule: the last two characters without 'W', read as an integer."""
    name = col_of(name)
    return F.regexp_replace(F.substring(name, -2, 2), "W", "").cast("int")


def first_w_stem(name: str | Column) -> Column:
    """Stem under the coarse rule: the text before the first capital 'W'."""
    return F.substring_index(col_of(name), "W", 1)


def scale_0_10(c: str | Column) -> Column:
    """Answer text '0'..'10' as a number; any other text is null."""
    c = col_of(c)
    return F.when(c.rlike(r"^([0-9]|10)\z"), c.cast("double")).otherwise(F.lit(None).cast("double"))


def left_right_number(c: str | Column) -> Column:
    """Left-right self-placement: 'Left' is 0, 'Right' is 10, digits their value."""
    c = col_of(c)
    return (F.when(c == F.lit("Left"), F.lit(0.0))
            .when(c == F.lit("Right"), F.lit(10.0))
            .when(c.rlike(r"^[0-9]+\z"), c.cast("double"))
            .otherwise(F.lit(None).cast("double")))


def row_sum(cols: Iterable[str | Column], skip_nulls: bool = True) -> Column:
    """Sum across columns; ``skip_nulls`` treats null as 0, otherwise null propagates."""
    parts = [col_of(c) for c in cols]
    if skip_nulls:
        parts = [F.coalesce(p, F.lit(0)) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def normalize_label(c: str | Column) -> Column:
    """Group labels use '_' where sheets use '-', e.g. '18-24' becomes '18_24'."""
    return F.replace(col_of(c), F.lit("-"), F.lit("_"))
