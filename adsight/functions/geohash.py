"""Geohash cells as native Column arithmetic (no per-row Python).

A geohash of ``p`` characters holds ``5p`` bits that alternate longitude, latitude, starting
with longitude; each bit says which half of the current interval the point lies in. After
``b`` bisections of an axis the bits are the index of the ``2^-b`` slice holding the point,
so we compute that index directly and correct it against the exact slice edges (dyadic
fractions, hence exact doubles).

Each character then takes a 3-bit chunk of one axis and a 2-bit chunk of the other; a
32-entry table, derived below from the alphabet, maps the pair straight to the character.
The expression stays small: per character one shift and mask of each axis index and a
``substr``. Pass plain column references for ``lon`` and ``lat`` (not long expressions),
because each is used several times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _interleave(first3: int, second2: int) -> int:
    """5-bit value whose bits, high to low, are f2 s1 f1 s0 f0."""
    f2, f1, f0 = (first3 >> 2) & 1, (first3 >> 1) & 1, first3 & 1
    s1, s0 = (second2 >> 1) & 1, second2 & 1
    return (f2 << 4) | (s1 << 3) | (f1 << 2) | (s0 << 1) | f0


# Character for (3-bit chunk, 2-bit chunk), indexed by chunk3 * 4 + chunk2.
_CHUNK_TABLE = "".join(GEOHASH_ALPHABET[_interleave(j >> 2, j & 3)] for j in range(32))


def _slice_index(x: Column, lo: float, span: float, bits: int) -> Column:
    """Index of the ``span / 2^bits`` slice of ``[lo, lo + span]`` that holds ``x``."""
    n = 1 << bits
    width = span / n
    q = F.floor((x - F.lit(lo)) / F.lit(width)).cast("long")
    below = (x < F.lit(lo) + q.cast("double") * F.lit(width)).cast("long")
    above = (x >= F.lit(lo) + (q + 1).cast("double") * F.lit(width)).cast("long")
    return F.least(F.greatest(q - below + above, F.lit(0).cast("long")),
                   F.lit(n - 1).cast("long"))


def _chunk(v: Column, total_bits: int, offset: int, width: int) -> Column:
    """``width`` bits of a ``total_bits``-bit value, ``offset`` bits below its top."""
    shift = total_bits - offset - width
    return F.shiftright(v, shift).bitwiseAND(F.lit((1 << width) - 1))


def _slice_index_sql(x: str, lo: float, span: float, bits: int) -> str:
    n = 1 << bits
    width = repr(span / n)
    q = f"CAST(floor(({x} - ({lo!r})) / {width}) AS BIGINT)"
    below = f"CAST({x} < ({lo!r}) + CAST({q} AS DOUBLE) * {width} AS BIGINT)"
    above = f"CAST({x} >= ({lo!r}) + CAST({q} + 1 AS DOUBLE) * {width} AS BIGINT)"
    return f"least(greatest({q} - {below} + {above}, 0L), {n - 1}L)"


def geohash_sql(lon: str, lat: str, precision: int = 8) -> str:
    """SQL text of ``geohash`` for two SQL expressions (use column names)."""
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    xi = _slice_index_sql(f"CAST({lon} AS DOUBLE)", -180.0, 360.0, lon_bits)
    yi = _slice_index_sql(f"CAST({lat} AS DOUBLE)", -90.0, 180.0, lat_bits)
    chars = []
    for k in range(precision):
        start = 5 * k
        lon_used, lat_used = (start + 1) // 2, start // 2
        if start % 2 == 0:
            big = f"(shiftright({xi}, {lon_bits - lon_used - 3}) & 7)"
            small = f"(shiftright({yi}, {lat_bits - lat_used - 2}) & 3)"
        else:
            big = f"(shiftright({yi}, {lat_bits - lat_used - 3}) & 7)"
            small = f"(shiftright({xi}, {lon_bits - lon_used - 2}) & 3)"
        chars.append(f"substr('{_CHUNK_TABLE}', CAST({big} * 4 + {small} + 1 AS INT), 1)")
    return (f"CASE WHEN {lon} IS NOT NULL AND {lat} IS NOT NULL "
            f"THEN concat({', '.join(chars)}) END")


def geohash(lon: Column | str, lat: Column | str, precision: int = 8) -> Column:
    """Standard geohash text of a point, ``precision`` characters (1 to 12); NULL when a
    coordinate is NULL."""
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    if isinstance(lon, str) and isinstance(lat, str):
        return F.expr(geohash_sql(f"`{lon}`", f"`{lat}`", precision))
    lon_c = F.col(lon) if isinstance(lon, str) else lon
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    xi = _slice_index(lon_c.cast("double"), -180.0, 360.0, lon_bits)
    yi = _slice_index(lat_c.cast("double"), -90.0, 180.0, lat_bits)
    table = F.lit(_CHUNK_TABLE)
    chars = []
    for k in range(precision):
        start = 5 * k
        lon_used, lat_used = (start + 1) // 2, start // 2
        if start % 2 == 0:   # longitude leads: 3 longitude bits, 2 latitude bits
            big, small = _chunk(xi, lon_bits, lon_used, 3), _chunk(yi, lat_bits, lat_used, 2)
        else:                # latitude leads: 3 latitude bits, 2 longitude bits
            big, small = _chunk(yi, lat_bits, lat_used, 3), _chunk(xi, lon_bits, lon_used, 2)
        pos = (big * 4 + small + 1).cast("int")
        chars.append(F.substr(table, pos, F.lit(1)))
    return F.when(lon_c.isNotNull() & lat_c.isNotNull(), F.concat(*chars))
