"""Seeded hash functions as Spark column expressions.

Every estimator in the library (vertex colours, edge parts, sketch buckets and signs) is driven by
explicit hash coefficients, so a result can be reproduced exactly and checked against SQL.  The
expressions below use only built-in arithmetic with non-negative remainders (``pmod``) and never
overflow a signed 64-bit value, whatever the input id:

* affine hash   ``h(x) = ((a*x + b) mod p) mod n`` with the small prime ``p = 8191``;
* cubic hash    ``q(x) = (k3*y^3 + k2*y^2 + k1*y + k0) mod P`` with ``y = x mod P`` and
  ``P = 2^31 - 1``, evaluated by Horner's rule with a reduction after every step;
* sign          ``1 - 2*(q(x) mod 2)``;
* edge part     ``q(((lo mod P)*1000003 + (hi mod P)) mod P) mod n`` of the canonical pair.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The small prime of the affine hash, and the Mersenne prime of the cubic hash.
AFFINE_PRIME = 8191
CUBIC_PRIME = 2_147_483_647
# Multiplier that folds the two endpoints of an edge into one cubic-hash key.
EDGE_KEY_MULTIPLIER = 1_000_003


@dataclass(frozen=True)
class HashRow:
    """Coefficients of one run or one sketch row."""

    row_no: int
    a: int
    b: int
    k3: int
    k2: int
    k1: int
    k0: int

    def __post_init__(self) -> None:
        if not 1 <= self.a < AFFINE_PRIME or not 0 <= self.b < AFFINE_PRIME:
            raise ValueError(f"affine coefficients out of range: a={self.a}, b={self.b}")
        for k in (self.k3, self.k2, self.k1, self.k0):
            if not 0 <= k < CUBIC_PRIME:
                raise ValueError(f"cubic coefficient out of range: {k}")

    def to_dict(self) -> dict[str, int]:
        return {"row_no": self.row_no, "a": self.a, "b": self.b,
                "k3": self.k3, "k2": self.k2, "k1": self.k1, "k0": self.k0}


def draw_hash_rows(count: int, seed: int) -> list[HashRow]:
    """Draw ``count`` coefficient rows from a seed, for callers without a coefficient table."""
    rng = random.Random(seed)
    rows = []
    for j in range(count):
        rows.append(HashRow(j, rng.randint(1, AFFINE_PRIME - 1), rng.randint(0, AFFINE_PRIME - 1),
                            rng.randint(1, CUBIC_PRIME - 2), rng.randint(0, CUBIC_PRIME - 2),
                            rng.randint(0, CUBIC_PRIME - 2), rng.randint(0, CUBIC_PRIME - 2)))
    return rows


def load_hash_rows(hash_table: DataFrame, count: int) -> list[HashRow]:
    """Read rows ``0 .. count-1`` of a coefficient table (columns row_no, a, b, k3, k2, k1, k0).

    These are parameters, not data: at most ``count`` rows reach the driver, and they are inlined
    into later plans as literals.
    """
    if count < 1:
        raise ValueError("at least one hash row is needed")
    wanted = (hash_table.where(F.col("row_no").between(0, count - 1))
              .select("row_no", "a", "b", "k3", "k2", "k1", "k0")
              .limit(count).collect())
    by_no = {r["row_no"]: r for r in wanted}
    missing = [j for j in range(count) if j not in by_no]
    if missing:
        raise ValueError(f"hash table lacks rows {missing}")
    return [HashRow(j, *(int(by_no[j][c]) for c in ("a", "b", "k3", "k2", "k1", "k0")))
            for j in range(count)]


def _lit(x: int) -> Column:
    return F.lit(x).cast("bigint")


def affine_hash(x: Column | str, a: int, b: int, buckets: int, prime: int = AFFINE_PRIME) -> Column:
    """``((a*x + b) mod prime) mod buckets`` as an int, exact for any 64-bit ``x``."""
    if buckets < 1:
        raise ValueError("the number of buckets must be at least 1")
    if buckets > prime:
        raise ValueError(f"a hash modulo {prime} cannot fill {buckets} buckets")
    x = F.col(x) if isinstance(x, str) else x
    reduced = F.pmod(x, _lit(prime))
    return F.pmod(F.pmod(_lit(a) * reduced + _lit(b), _lit(prime)), _lit(buckets)).cast("int")


# The coefficients that each kind of hash takes from a row, highest power first.
HASH_KINDS = {"affine": ("a", "b"), "affine_large": ("k1", "k0"), "cubic": ("k3", "k2", "k1", "k0")}


@dataclass(frozen=True)
class HashFamily:
    """The kind of hash that spreads ids over colours or buckets, and its prime.

    ``affine`` and ``affine_large`` are lines with small and large coefficients, ``cubic`` is a
    polynomial whose values at any four ids are independent.  Ids that are equal modulo the prime always
    share a bucket, and no hash can fill more buckets than its prime.
    """

    kind: str = "affine"
    prime: int = AFFINE_PRIME

    def __post_init__(self) -> None:
        if self.kind not in HASH_KINDS:
            raise ValueError(f"unknown hash {self.kind!r}; choose from {', '.join(HASH_KINDS)}")
        if not 2 <= self.prime <= CUBIC_PRIME:
            raise ValueError(f"the prime must lie between 2 and {CUBIC_PRIME}, got {self.prime}")

    def bucket(self, x: Column | str, row: HashRow, buckets: int) -> Column:
        """The bucket ``0 .. buckets-1`` of ``x`` under the coefficients of ``row``, as an int."""
        if self.kind == "affine":
            return affine_hash(x, row.a, row.b, buckets, self.prime)
        if not 1 <= buckets <= self.prime:
            raise ValueError(f"a hash modulo {self.prime} cannot fill {buckets} buckets")
        p = _lit(self.prime)
        y = F.pmod(F.col(x) if isinstance(x, str) else x, p)
        first, *rest = (getattr(row, name) % self.prime for name in HASH_KINDS[self.kind])
        value = _lit(first)
        for coefficient in rest:
            value = F.pmod(value * y + _lit(coefficient), p)
        return F.pmod(value, _lit(buckets)).cast("int")


AFFINE = HashFamily()


def cubic_hash(x: Column | str, row: HashRow) -> Column:
    """``q(x) = (k3*y^3 + k2*y^2 + k1*y + k0) mod P`` with ``y = x mod P``, as a bigint."""
    x = F.col(x) if isinstance(x, str) else x
    p = _lit(CUBIC_PRIME)
    y = F.pmod(x, p)
    acc = F.pmod(_lit(row.k3) * y + _lit(row.k2), p)
    acc = F.pmod(acc * y + _lit(row.k1), p)
    return F.pmod(acc * y + _lit(row.k0), p)


def sign_hash(x: Column | str, row: HashRow) -> Column:
    """``+1`` or ``-1`` from the parity of the cubic hash."""
    return (F.lit(1) - F.lit(2) * F.pmod(cubic_hash(x, row), _lit(2))).cast("int")


def edge_part(u: Column | str, v: Column | str, row: HashRow, parts: int) -> Column:
    """Part ``0 .. parts-1`` of an undirected edge; both directions get the same part."""
    if parts < 1:
        raise ValueError("the number of parts must be at least 1")
    u = F.col(u) if isinstance(u, str) else u
    v = F.col(v) if isinstance(v, str) else v
    p = _lit(CUBIC_PRIME)
    lo, hi = F.least(u, v), F.greatest(u, v)
    key = F.pmod(F.pmod(lo, p) * _lit(EDGE_KEY_MULTIPLIER) + F.pmod(hi, p), p)
    return F.pmod(cubic_hash(key, row), _lit(parts)).cast("int")


def sorted_triplet(x: Column, y: Column, z: Column) -> tuple[Column, Column, Column]:
    """The three values in ascending order, as (smallest, middle, largest)."""
    lo = F.least(x, y, z)
    hi = F.greatest(x, y, z)
    mid = x + y + z - lo - hi
    return lo, mid, hi


def check_positive(**values: int) -> None:
    """Raise ``ValueError`` unless every named parameter is an integer of at least 1."""
    for name, value in values.items():
        if not isinstance(value, int) or isinstance(value, bool) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")


def rows_literal(rows: Sequence[HashRow]) -> Column:
    """The coefficient rows as an array of structs, for ``inline`` or ``explode``."""
    return F.array(*[F.struct(*(F.lit(getattr(r, c)).cast("int" if c == "row_no" else "bigint").alias(c)
                                for c in ("row_no", "a", "b", "k3", "k2", "k1", "k0")))
                     for r in rows])
