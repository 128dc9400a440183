"""Column expressions: every function here takes and returns ``Column`` objects, so the
work stays inside Spark's generated code."""

from seatcast.functions.scalar import *
