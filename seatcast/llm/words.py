"""Words, 64-bit mixing and label folds shared by the text operators.

A word is a run of bytes other than space and the control characters 9 to 13. These are
the bytes that ``bytes.split`` splits on, and ``bytes.lower`` changes A-Z only, so both
work on UTF-8 without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def utf8(column: pa.Array) -> pa.Array:
    """A string column as its bytes, without a copy."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary())


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", rows: int = 512,
           size: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into runs of rows that hold about ``size`` bytes of text at
    most, with the texts as UTF-8; null counts as empty. One text is never cut."""
    for batch in batches:
        column = utf8(batch.column(batch.schema.get_field_index(text)))
        start = held = 0
        texts: list[bytes] = []
        for i in range(len(column)):
            value = column[i].as_py() or b""
            if texts and (held + len(value) > size or len(texts) == rows):
                yield batch.slice(start, i - start), texts
                start, held, texts = i, 0, []
            texts.append(value)
            held += len(value)
        if texts:
            yield batch.slice(start), texts


def fold(identifier: Column, parts: int) -> Column:
    """A stable fold of 0 to ``parts`` - 1 from an identifier's decimal text; null for null."""
    return F.crc32(identifier.cast("string").cast("binary")) % parts
