"""IPv4 address expressions.

An attacker is identified by its source address as an unsigned 32-bit number
(``a*2^24 + b*2^16 + c*2^8 + d``) held in a long. Only canonical dotted quads
are accepted: four decimal numbers 0 to 255, no sign, space or leading zero
except a lone ``0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(0|[1-9][0-9]{0,2})"
# Canonical dotted quad; \z anchors at the true end (no trailing newline).
CANONICAL_IPV4 = "^" + r"\.".join([_OCTET] * 4) + r"\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _octets(c: Column) -> list[Column]:
    parts = F.split(c, r"\.")
    return [F.get(parts, i).try_cast("long") for i in range(4)]


def is_canonical_ipv4(col: Column | str) -> Column:
    """True when the string is a canonical dotted quad, false otherwise (never NULL)."""
    c = _col(col)
    in_range = F.lit(True)
    for octet in _octets(c):
        in_range = in_range & (octet <= 255)
    return F.coalesce(c.rlike(CANONICAL_IPV4) & in_range, F.lit(False))


def ip_to_id(col: Column | str) -> Column:
    """Address as an unsigned 32-bit number; NULL when it is not canonical."""
    c = _col(col)
    a, b, cc, d = _octets(c)
    value = F.shiftleft(a, 24) + F.shiftleft(b, 16) + F.shiftleft(cc, 8) + d
    return F.when(is_canonical_ipv4(c), value)


def id_to_ip(col: Column | str) -> Column:
    """Dotted form of an address id."""
    c = _col(col)
    return F.concat_ws(
        ".",
        *[F.shiftright(c, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)],
    )
