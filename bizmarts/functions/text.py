"""String normalization shared by matching and grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_lower(c: Column) -> Column:
    """Lower-case (Unicode-aware) with leading and trailing white space removed; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def squeeze_spaces(c: Column) -> Column:
    """``strip_lower`` with inner runs of white space collapsed to one space."""
    return F.regexp_replace(strip_lower(c), r"(?U)\s+", " ")


# Accented Latin letters and the plain letters they fold to, position by position.
ACCENTED = "àáâãäåāăąçćčďèéêëēęěìíîïīñńňòóôõöøōőùúûüūůűųýÿžźżśšşłđßœæ"
PLAIN = "aaaaaaaaaccc" + "deeeeeeeiiiii" + "nnnoooooooo" + "uuuuuuuuyyzzzsssldsoa"


def fold_accents(c: Column) -> Column:
    """Replace common accented Latin letters by their plain letter (lower case input)."""
    return F.translate(c, ACCENTED, PLAIN)


def name_key(first: Column, last: Column) -> Column:
    """'first|last' lower-cased, accents folded, spaces squeezed; NULL when both are NULL."""
    def part(c: Column) -> Column:
        return F.coalesce(fold_accents(squeeze_spaces(c)), F.lit(""))

    return F.when(first.isNotNull() | last.isNotNull(), F.concat_ws("|", part(first), part(last)))
