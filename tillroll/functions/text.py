"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters that the catalogue exports leave inside text fields.
CONTROL_CHARACTERS = "\r\n\t"


def strip(column: Column | str, characters: str = CONTROL_CHARACTERS) -> Column:
    """Delete every CR, LF and tab, then trim leading and trailing spaces.

    Deleting does not insert anything: ``"a\\tb"`` becomes ``"ab"``. Only the
    space character U+0020 is trimmed; other white space stays. NULL stays NULL.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.trim(F.translate(col, characters, ""))


def packed(column: Column | str) -> Column:
    """Text as bytes that :func:`unpacked` turns back; lowercase hexadecimal text takes half the space.

    Hexadecimal ids hardly compress, so that they make up most of what a
    shuffle of sales moves. Equal texts, and only these, have equal bytes.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.when(
        col.rlike(r"\A(?:[0-9a-f]{2})+\z"), F.concat(F.lit(b"\x01"), F.unhex(col))
    ).otherwise(F.concat(F.lit(b"\x00"), col.cast("binary")))


def unpacked(column: Column | str) -> Column:
    """The text that :func:`packed` was given."""
    col = F.col(column) if isinstance(column, str) else column
    content = F.substring(col, 2, 2**31 - 1)
    return F.when(F.substring(col, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(content))).otherwise(content.cast("string"))
