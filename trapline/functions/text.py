"""Text expressions: the folded comparison form of credentials and names.

``fold(x)`` is how user names, passwords and sensor names are compared and
grouped: canonical decomposition (NFD), combining marks (Unicode general
category M) removed, lower case, trailing U+0020 spaces removed. So ``Root``,
``root `` and ``röot`` are one value, while `` root`` (leading space) is not.

The expression runs inside the JVM: the decomposition step is a ``translate``
whose character table is derived once from the Unicode database shipped with
Python, so no Python code runs per row.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))


@functools.lru_cache(maxsize=1)
def mark_table() -> tuple[str, str]:
    """Return the (from, to) strings of the ``translate`` that strips marks.

    Each code point whose decomposition without marks is a single other
    character maps to it; code points that are only marks map to nothing
    (they sit at the end of ``from``, past the length of ``to``). Code points
    whose decomposition keeps several base characters (Hangul syllables and a
    few dozen Indic letters) carry no mark and are left as they are.
    """
    mapped_from: list[str] = []
    mapped_to: list[str] = []
    removed: list[str] = []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        stripped = _strip_marks(ch)
        if stripped == ch:
            continue
        if stripped == "":
            removed.append(ch)
        elif len(stripped) == 1:
            mapped_from.append(ch)
            mapped_to.append(stripped)
    return "".join(mapped_from) + "".join(removed), "".join(mapped_to)


def fold(col: Column | str) -> Column:
    """Folded comparison form of a string column (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = mark_table()
    return F.rtrim(F.lower(F.translate(c, src, dst)))


def decode_text(col: Column | str) -> Column:
    """Decode a binary column as UTF-8, or as Latin-1 when it is not valid UTF-8.

    Sensors may send raw bytes for user names, passwords and banners. Valid
    UTF-8 is kept; anything else is read byte for byte as Latin-1, so no
    record is lost to an encoding error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.try_validate_utf8(c.cast("string")), F.decode(c, "ISO-8859-1"))
