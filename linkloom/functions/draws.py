"""Hash-based pseudorandom numbers that are deterministic across runs and task retries."""

from __future__ import annotations

RANDOM_BITS = 40


def uniform_hash_sql(columns: str) -> str:
    """Return a SQL expression that hashes `columns` to a uniform value in the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({columns}), {64 - RANDOM_BITS}) + 0.5D) / {2**RANDOM_BITS})"
