"""Geohash of a (latitude, longitude) pair as a Spark column expression.

A geohash of ``precision`` characters holds 5 * precision bits, interleaved longitude
first; for 5 characters that is 13 longitude and 12 latitude bits. Both axes then have the
same cell width, 180 / 2**12 degrees. A point on a cell edge belongs to the upper cell,
which ``floor`` gives directly. Dividing by the cell width (an exact power-of-two fraction
of 180) before taking the floor keeps edge points exact.

Each character covers five consecutive interleaved bits, so it always takes three
consecutive bits of one axis and two of the other, in the order A B A B A. Rather than
interleave 25 single bits, every character is looked up in one 32-entry table indexed by
(three bits) * 4 + (two bits); the table is derived from the alphabet below. This keeps
the expression small enough for whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Base-32 alphabet of geohash strings (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _char_table() -> str:
    """Character for every (a, b), a of 3 bits and b of 2 bits, placed as a2 b1 a1 b0 a0."""
    out = []
    for idx in range(32):
        a, b = idx >> 2, idx & 3
        code = (((a >> 2) & 1) << 4) | (((b >> 1) & 1) << 3) | (((a >> 1) & 1) << 2) | ((b & 1) << 1) | (a & 1)
        out.append(GEOHASH_ALPHABET[code])
    return "".join(out)


_CHAR_TABLE = _char_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_position(lat, lng) -> Column:
    """True when both coordinates are present, not NaN and within range."""
    lat, lng = _col(lat), _col(lng)
    return (lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
            & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0))


def _char_layout(precision: int):
    """For every character: ((axis, lowest bit) of its 3-bit part, (axis, lowest bit) of its
    2-bit part). Axis 0 is longitude, 1 latitude."""
    bits = 5 * precision
    lng_parity = (bits - 1) % 2  # the highest position holds a longitude bit

    def owner(pos):
        # Either axis holds every other position, so bit pos // 2 of its value sits at pos.
        return (0 if pos % 2 == lng_parity else 1), pos // 2

    layout = []
    for k in range(precision):
        positions = [5 * (precision - 1 - k) + j for j in (4, 3, 2, 1, 0)]
        owners = [owner(p) for p in positions]
        a_axis, b_axis = owners[0][0], owners[1][0]
        a_low = min(bit for axis, bit in owners if axis == a_axis)
        b_low = min(bit for axis, bit in owners if axis == b_axis)
        layout.append(((a_axis, a_low), (b_axis, b_low)))
    return layout


def geohash(lat, lng, precision: int = 5) -> Column:
    """Standard geohash string of ``precision`` characters, NULL for an invalid position."""
    lat, lng = _col(lat), _col(lng)
    bits = 5 * precision
    lng_bits, lat_bits = (bits + 1) // 2, bits // 2
    lat_cells, lng_cells = 1 << lat_bits, 1 << lng_bits
    y = F.least(F.floor(lat / F.lit(180.0 / lat_cells)) + F.lit(lat_cells // 2), F.lit(lat_cells - 1))
    x = F.least(F.floor(lng / F.lit(360.0 / lng_cells)) + F.lit(lng_cells // 2), F.lit(lng_cells - 1))
    axes = (x, y)
    chars = []
    for (a_axis, a_low), (b_axis, b_low) in _char_layout(precision):
        a = F.shiftright(axes[a_axis], a_low).bitwiseAND(F.lit(7))
        b = F.shiftright(axes[b_axis], b_low).bitwiseAND(F.lit(3))
        chars.append(F.substring(F.lit(_CHAR_TABLE), (a * F.lit(4) + b + F.lit(1)).cast("int"), 1))
    return F.when(valid_position(lat, lng), F.concat(*chars))


def geo_rowkey(lat, lng, precision: int = 5) -> Column:
    """Row key of the geo dimension: the geohash written backwards, so that neighbouring
    cells do not share a key prefix."""
    return F.reverse(geohash(lat, lng, precision))
