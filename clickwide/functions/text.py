"""String helpers: URL prefixes, JSON text of maps, blank checks, keyword normalisation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from clickwide.functions.udfs import normalise_keyword

__all__ = ["url_prefix", "map_to_json", "trim_spaces", "is_blank", "strip_white_space", "utf8_bytes",
           "normalise_keyword"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_prefix(url) -> Column:
    """Everything up to and including the last '/', NULL when there is no '/' or no url.

    Scheme and host are kept, and a slash in the query string counts:
    '/a/b?x=/c/d' gives '/a/b?x=/c/'.
    """
    url = _col(url)
    pos_from_end = F.instr(F.reverse(url), "/")
    return F.when(pos_from_end > 0, url.substr(F.lit(1), F.length(url) - pos_from_end + F.lit(1)))


def map_to_json(m) -> Column:
    """Compact JSON text of a string map: NULL-valued entries dropped, keys sorted by code
    point, non-ASCII characters written as themselves; a NULL map gives the text 'null'."""
    m = _col(m)
    present = F.map_filter(m, lambda k, v: v.isNotNull())
    ordered = F.map_from_entries(F.sort_array(F.map_entries(present)))
    return F.coalesce(F.to_json(ordered), F.lit("null"))


def trim_spaces(s) -> Column:
    """Remove leading and trailing space characters only (a tab or U+3000 stays)."""
    return F.trim(_col(s))


def is_blank(s) -> Column:
    """NULL, or empty once leading and trailing spaces are removed."""
    s = _col(s)
    return s.isNull() | (F.trim(s) == F.lit(""))


def strip_white_space(s) -> Column:
    """Remove leading and trailing Unicode white space (tabs, line breaks, U+3000 ...)."""
    return F.regexp_replace(_col(s), r"(?U)^\s+|\s+$", "")


def utf8_bytes(s) -> Column:
    return F.octet_length(_col(s))
