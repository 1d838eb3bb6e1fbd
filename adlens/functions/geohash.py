"""Geohash cells computed with column arithmetic.

A geohash of ``p`` characters holds ``5p`` bits: longitude and latitude are
each scaled to an integer grid, their bits are interleaved starting with
longitude, and every 5-bit group is written in the geohash base-32 alphabet.
This is exactly the usual interval-bisection encoding.

Every character covers five consecutive interleaved bits, which is either
three longitude bits and two latitude bits (lon, lat, lon, lat, lon) or the
other way round.  So each character is one lookup, by the two bit chunks cut
from the grid cells, in a 32-entry table built from that rule: eight small
expressions per 8-character cell instead of forty single-bit terms, which
keeps the generated code small enough to be compiled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _group_table() -> str:
    """Character of each 5-bit group whose bits alternate between a 3-bit chunk
    ``a`` and a 2-bit chunk ``b`` (a, b, a, b, a), indexed by ``a * 4 + b``."""
    chars = []
    for index in range(32):
        a, b = index >> 2, index & 3
        value = (
            ((a >> 2) & 1) << 4 | ((b >> 1) & 1) << 3 | ((a >> 1) & 1) << 2 | (b & 1) << 1 | (a & 1)
        )
        chars.append(GEOHASH_ALPHABET[value])
    return "".join(chars)


# A group starts on a longitude bit (3 longitude bits, 2 latitude bits) or on a
# latitude bit (the other way round); both read this table.
_GROUP_TABLE = _group_table()


def lon_bits(precision: int) -> int:
    return (5 * precision + 1) // 2


def lat_bits(precision: int) -> int:
    return 5 * precision // 2


def lon_cell_index(lon: Column, precision: int = 8) -> Column:
    """Longitude cell number on the geohash grid of ``precision`` characters."""
    return _grid(lon, -180.0, 360.0, lon_bits(precision))


def lat_cell_index(lat: Column, precision: int = 8) -> Column:
    """Latitude cell number on the geohash grid of ``precision`` characters."""
    return _grid(lat, -90.0, 180.0, lat_bits(precision))


def _grid(value: Column, low: float, span: float, bits: int) -> Column:
    cells = 1 << bits
    scaled = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(cells)))
    return F.greatest(F.least(scaled, F.lit(cells - 1)), F.lit(0)).cast("long")


def _chunk(v: Column, total_bits: int, start: int, n: int) -> Column:
    """``n`` bits of ``v`` starting ``start`` bits below its top bit."""
    return F.shiftright(v, total_bits - start - n).bitwiseAND(F.lit((1 << n) - 1))


def geohash_of_cells(x: Column, y: Column, precision: int = 8) -> Column:
    """Geohash string from longitude and latitude cell numbers.

    Each input is read once per character, so pass plain columns (compute the
    cells in an earlier projection).
    """
    lon_n, lat_n = lon_bits(precision), lat_bits(precision)
    chars = []
    for k in range(precision):
        start = 5 * k
        if start % 2 == 0:
            index = _chunk(x, lon_n, start // 2, 3) * 4 + _chunk(y, lat_n, start // 2, 2)
        else:
            index = _chunk(y, lat_n, (start - 1) // 2, 3) * 4 + _chunk(x, lon_n, (start + 1) // 2, 2)
        chars.append(F.lit(_GROUP_TABLE).substr(index.cast("int") + 1, F.lit(1)))
    return F.concat(*chars)


def geohash(lon: Column, lat: Column, precision: int = 8) -> Column:
    """Base-32 geohash string of ``precision`` characters (1-12) for numeric coordinates.

    For large inputs prefer computing :func:`lon_cell_index` and
    :func:`lat_cell_index` in one projection and :func:`geohash_of_cells` in
    the next, so the cell numbers are computed once per row.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    return geohash_of_cells(lon_cell_index(lon, precision), lat_cell_index(lat, precision), precision)
