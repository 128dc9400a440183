"""Secrets in text: fixed patterns, and values in credential contexts that are hard to guess."""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, a link to it, and the value.
CONTEXT = re.compile(r"""(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api[ _-]?key|private[ _-]?key|bearer|login)"""
                     r"""["']?(?:\s*[:=]\s*|\s+(?i:is|was)\s+|\s+(?=\S*\d))["']?([^\s"'<>,;]{6,})""", re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "credential", "api", "private", "bearer", "login")

#: Bits of guessing work from which a value counts as a secret.
SECRET_BITS = 45.0

#: Words that guessers try first, in that order.
COMMON = ("password qwerty letmein welcome admin login master secret dragon monkey football baseball iloveyou "
          "sunshine princess shadow superman batman trustno hello freedom whatever charlie jordan hunter ranger "
          "summer winter spring autumn monday friday love angel test guest user root changeme default example "
          "sample token access system server database computer internet google london england flower orange "
          "purple yellow silver golden killer soccer hockey tiger ginger pepper cookie cheese coffee").split()
RANKS = {word: rank for rank, word in enumerate(COMMON, 1)}
LONGEST = max(map(len, COMMON))

#: Neighbouring keys in rows, and the alphabet, which is walked in the same way.
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
STEPS = {pair for row in ROWS for way in (row, row[::-1]) for pair in zip(way, way[1:], strict=False)}
STEPS |= {pair for row, below in zip(ROWS[:3], ROWS[1:4], strict=True) for a, b in zip(row, below, strict=False) for pair in ((a, b), (b, a))}

DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d", re.ASCII)
YEAR_BITS, DAY_BITS = log2(120), log2(120 * 366)
#: Lengths of repeated units, other than single characters.
UNITS = range(2, 9)
#: Characters up to which a repeat or walk may also end early; longer ones are taken to their end.
CUT_SHORT = 16
#: What a guesser pays to try one more part.
PART_BITS = 1.0


def _character_bits(character: str) -> float:
    if character.isdigit():
        return log2(10)
    return log2(26) if character.isalpha() else log2(33)


def guess_bits(value: str) -> float:
    """The work of guessing ``value``, as the logarithm of the number of guesses: the
    cheapest way to cut it into common words, dates, repeats, keyboard walks and characters tried one by one.

    ``best[i]`` is the cheapest way to the first i characters, and each part that starts at i offers
    its end a price. The lengths of repeats and walks are counted once, from the end backwards, so the time grows
    with the value's length.
    """
    low, size = value.lower(), len(value)
    best = [0.0] + [float("inf")] * size
    same = [1] * (size + 1)  # Length of the run of one character from i on.
    walk = [1] * (size + 1)
    for i in range(size - 2, -1, -1):
        same[i] = same[i + 1] + 1 if low[i] == low[i + 1] else 1
        walk[i] = walk[i + 1] + 1 if (low[i], low[i + 1]) in STEPS else 1

    again = {unit: [0] * (size + 1) for unit in UNITS}  # How far the characters from i on equal those a unit later.
    for unit, run in again.items():
        for i in range(size - unit - 1, -1, -1):
            run[i] = run[i + 1] + 1 if low[i] == low[i + unit] else 0

    def offer(end: int, price: float) -> None:
        best[end] = min(best[end], price)

    def lengths(most: int, unit: int, least: int) -> list[int]:
        """Lengths of at least ``least`` whole units at which a part that could go on for ``most`` may end."""
        most -= most % unit
        return [*range(least * unit, min(most, CUT_SHORT + 1), unit), most] if most >= least * unit else []

    for i in range(size):
        here = best[i]
        offer(i + 1, here + _character_bits(value[i]) + (value[i].isupper() and 1))
        here += PART_BITS
        for n in range(4, min(LONGEST, size - i) + 1):
            if rank := RANKS.get(low[i:i + n]):
                offer(i + n, here + log2(rank) + 1 + (value[i:i + n] != low[i:i + n]) * 2)
        for n in lengths(same[i], 1, 3):
            offer(i + n, here + _character_bits(value[i]) + log2(n))
        for n in lengths(walk[i], 1, 3):
            offer(i + n, here + log2(40) + log2(n) + 1)
        if found := DATE.match(value, i):
            offer(found.end(), here + (YEAR_BITS if found.end() - i == 4 else DAY_BITS))
        for unit, run in again.items() if same[i] < CUT_SHORT else ():
            if run[i] >= unit:
                price = here + sum(map(_character_bits, value[i:i + unit]))
                for n in lengths(unit + run[i], unit, 2):
                    offer(i + n, price + log2(n // unit))
            if run[i] >= CUT_SHORT:
                break  # Longer units that repeat here are multiples of this one and cost more.
    return best[size]


def find_secrets(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, bits)`` of each secret in code points, by start and kind.

    ``assign`` is a credential's name with its value of 6 characters or more, ``access`` an access key
    id, ``hex`` a long hexadecimal number. ``guess`` is a value in a wider credential context that takes
    ``SECRET_BITS`` or more to guess and overlaps none of the others.
    """
    low = text.lower()
    found = []
    if any(word in low for word in ASSIGN_WORDS):
        found += [("assign", m.start(), m.end(), guess_bits(m[1])) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(kind, m.start(), m.end(), guess_bits(m[0])) for kind, pattern in (("access", ACCESS), ("hex", HEX))
              for m in pattern.finditer(text)]
    if any(word in low for word in CONTEXT_WORDS):
        taken = sorted((start, end) for _, start, end, _ in found)
        starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            before = bisect_left(starts, end)
            free = not before or reach[before - 1] <= start
            if free and (bits := guess_bits(m[1])) >= SECRET_BITS:
                found.append(("guess", start, end, bits))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def secrets(text: Column) -> Column:
    """An array of ``(kind, start, end, bits)`` for each text; empty for null and empty texts."""
    def run(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("bits", pa.float64())])
        rows = [[dict(zip(("kind", "start", "end", "bits"), x, strict=True)) for x in find_secrets(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(kind))
    return F.arrow_udf(run, "array<struct<kind:string,start:long,end:long,bits:double>>")(text.cast("string"))
