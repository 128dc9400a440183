"""Reshaping between wide and long layouts.

The wide panel holds one column per (variable, wave). Turning it long with a melt and a
pivot would multiply rows by the number of columns and shuffle twice; here each wide
row becomes its wave rows with one ``inline`` of an array of structs, a narrow
operation with no shuffle.
"""

from __future__ import annotations

import re
from collections import OrderedDict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatcast.functions.scalar import WAVE_COLUMN_PATTERN

_WAVE_RE = re.compile(WAVE_COLUMN_PATTERN)


def wave_columns(columns: Sequence[str]) -> list[tuple[str, str, int]]:
    """(column, stem, wave) for every wave column name, in schema order."""
    out = []
    for name in columns:
        m = _WAVE_RE.match(name)
        if m:
            out.append((name, m.group(1), int(m.group(2))))
    return out


def stems_by_coverage(columns: Sequence[str], min_cols: int, max_cols: int) -> "OrderedDict[str, dict[int, str]]":
    """Stems with between ``min_cols`` and ``max_cols`` wave columns, inclusive, in order of
    first appearance, each mapping wave -> column name."""
    stems: OrderedDict[str, dict[int, str]] = OrderedDict()
    for name, stem, wave in wave_columns(columns):
        stems.setdefault(stem, {})[wave] = name
    return OrderedDict((s, w) for s, w in stems.items() if min_cols <= len(w) <= max_cols)


def _common_type(types: list[T.DataType]) -> T.DataType:
    if all(t == types[0] for t in types):
        return types[0]
    if any(isinstance(t, T.StringType) for t in types):
        return T.StringType()
    if all(isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)) for t in types):
        return T.LongType()
    return T.DoubleType()


def panel_to_long(df: DataFrame, id_col: str = "id", min_cols: int = 16, max_cols: int = 25,
                  wave_col: str = "wave") -> DataFrame:
    """Wide panel to one row per (id, wave) for the stems asked in enough waves.

    A stem whose wave columns mix types is cast to a common one (string when any is
    text). A wave where every kept stem is null gives no row.
    """
    stems = stems_by_coverage(df.columns, min_cols, max_cols)
    if not stems:
        raise ValueError("no variable stem has the required number of wave columns")
    types = {f.name: f.dataType for f in df.schema.fields}
    stem_type = {s: _common_type([types[c] for c in waves.values()]) for s, waves in stems.items()}
    all_waves = sorted({w for waves in stems.values() for w in waves})
    structs = []
    for w in all_waves:
        fields = [F.lit(w).alias(wave_col)]
        for s, waves in stems.items():
            src = F.col(f"`{waves[w]}`") if w in waves else F.lit(None)
            fields.append(src.cast(stem_type[s]).alias(s))
        structs.append(F.struct(*fields))
    long = df.select(F.col(id_col), F.inline(F.array(*structs)))
    any_value = None
    for s in stems:
        cond = F.col(f"`{s}`").isNotNull()
        any_value = cond if any_value is None else (any_value | cond)
    return long.filter(any_value)


def first_answers(df: DataFrame, id_col: str = "id", wave_col: str = "entry_wave") -> DataFrame:
    """Each row's first non-null value per stem, in order of the waves, and the first wave
    with any value. Stems are resolved one by one, so a row may mix waves; rows without a
    value are left out. Stems whose wave columns mix numbers and text become text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    by_wave: dict[int, list[str]] = {}
    values = []
    for stem, waves in stems_by_coverage(df.columns, 1, len(df.columns)).items():
        kind = _common_type([types[c] for c in waves.values()])
        values.append(F.coalesce(*[F.col(f"`{waves[w]}`").cast(kind) for w in sorted(waves)]).alias(stem))
        for wave, name in waves.items():
            by_wave.setdefault(wave, []).append(name)
    entry = F.coalesce(*[F.when(F.coalesce(*[F.col(f"`{c}`").cast("string") for c in by_wave[w]]).isNotNull(), F.lit(w))
                         for w in sorted(by_wave)])
    return df.select(id_col, entry.alias(wave_col), *values).filter(F.col(wave_col).isNotNull())


def long_to_panel(df: DataFrame, waves: Sequence[int], id_col: str = "id", wave_col: str = "wave") -> DataFrame:
    """One row per respondent from one row per respondent and wave: every other column becomes a column
    ``<name>W<wave>`` for each of ``waves``, null where there was no interview.

    A respondent's few interviews meet in one aggregation; there is no pivot, which would keep a running value for every new column."""
    columns = [c for c in df.columns if c not in (id_col, wave_col)]
    kept = df.filter(F.col(wave_col).isin(list(waves)))
    held = kept.groupBy(id_col).agg(F.map_from_entries(F.collect_list(F.struct(F.col(wave_col), F.struct(*columns)))).alias("held"))
    return held.select(id_col, *[F.try_element_at("held", F.lit(w))[c].alias(f"{c}W{w}") for c in columns for w in waves])


def drop_repeated_columns(df: DataFrame) -> DataFrame:
    """Only the first of several columns with the same name."""
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    first = {name: i for i, name in reversed(list(enumerate(df.columns)))}
    return numbered.select(*[F.col(f"c{i}").alias(name) for name, i in sorted(first.items(), key=lambda x: x[1])])


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], variable: str = "variable",
         value: str = "value", value_type: str = "string") -> DataFrame:
    """Wide to (ids..., variable, value), keeping nulls. Values are cast to one type first."""
    cast = df.select(*ids, *[F.col(f"`{c}`").cast(value_type).alias(c) for c in values])
    return cast.unpivot(list(ids), list(values), variable, value)


def pivot_first(df: DataFrame, keys: Sequence[str], column: str, value: str, order: str,
                levels: Sequence[str] | None = None) -> DataFrame:
    """Long to wide with, per cell, the first non-null value in ``order``."""
    levels = levels if levels is not None else sorted(r[0] for r in df.select(column).distinct().collect()
                                                      if r[0] is not None)
    nonnull = df.filter(F.col(value).isNotNull())
    aggs = [F.min_by(F.when(F.col(column) == F.lit(lv), F.col(value)),
                     F.when(F.col(column) == F.lit(lv), F.col(order))).alias(str(lv)) for lv in levels]
    return nonnull.groupBy(*keys).agg(*aggs)
