"""Network-setting checks of the device setup form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwell.functions.time import col

# White space removed by a form's trim: ASCII white space plus the Unicode
# space separators, line and paragraph separators and the byte-order mark.
_WS = r"[\s\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

_IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def clean_text(c: str | Column) -> Column:
    """Null as empty, then leading and trailing white space removed."""
    return F.regexp_replace(F.coalesce(col(c), F.lit("")), f"^{_WS}+|{_WS}+$", "")


def is_ipv4(c: str | Column) -> Column:
    """Four dot-separated groups of 1-3 ASCII digits, each at most 255.

    Leading zeros pass (``010.0.0.1``); null and empty text are not valid.
    """
    text = col(c)
    shape = F.coalesce(text.rlike(_IPV4_SHAPE), F.lit(False))
    in_range = F.forall(F.split(text, r"\."), lambda g: g.try_cast("int") <= 255)
    return shape & F.coalesce(in_range, F.lit(False))
