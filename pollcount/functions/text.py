"""Text normalisation, display formats and wall-clock times."""

import datetime as dt
import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _capital_letters() -> tuple[str, str]:
    """All small letters that have a single capital, and these capitals."""
    one = lambda c: c.upper() if len(c.upper()) == 1 else c.title()
    pairs = [(c, one(c)) for c in map(chr, range(sys.maxunicode + 1)) if c.upper() != c and len(one(c)) == 1 and one(c) != c]
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


@cache
def _accented_letters() -> tuple[str, str]:
    """All characters that decompose into one other and combining marks, and that one."""
    pairs = []
    for c in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.decomposition(c)[:1] not in ("", "<"):
            base = [x for x in unicodedata.normalize("NFD", c) if not unicodedata.category(x).startswith("M")]
            if len(base) == 1:
                pairs.append((c, base[0]))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


#: First, middle and last parts of Korean syllables, each syllable being one character for all its parts.
_INITIALS, _VOWELS, _FINALS = ("".join(map(chr, range(first, first + n))) for first, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))


def _syllable_parts(text: Column) -> Column:
    """``text`` with Korean syllables taken apart, as some keyboards and file systems write them."""
    def parts(c: Column) -> Column:
        n = F.ascii(c) - 0xAC00
        pick = lambda letters, i: F.substring(F.lit(letters), i.cast("int"), F.lit(1))
        final = F.when(n % 28 > 0, pick(_FINALS, n % 28)).otherwise("")
        return F.when(c.between("\uac00", "\ud7a3"), F.concat(pick(_INITIALS, F.floor(n / 588) + 1), pick(_VOWELS, F.floor(n / 28) % 21 + 1), final)).otherwise(c)

    return F.when(text.rlike("[\uac00-\ud7a3]"), F.array_join(F.transform(F.split(text, ""), parts), "")).otherwise(text)


def capitals(text: Column) -> Column:
    """Upper-cased character by character: a letter without a single capital, such as ß, stays."""
    return F.translate(text, *_capital_letters())


def plain_name_key(name: Column) -> Column:
    """Name compared without accents, case or spacing, in any script; NULL for a blank one.

    Only combining marks of the decomposed text count as accents, so letters such as ø
    and o stay different; Spark's accent-insensitive collations would make them equal.
    """
    letters = F.regexp_replace(F.translate(_syllable_parts(name), *_accented_letters()), r"\p{M}+", "")
    spaced = F.regexp_replace(F.regexp_replace(letters, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.nullif(F.lower(capitals(spaced)), F.lit(""))


def name_key(name: Column) -> Column:
    """Name compared without case or spacing: trimmed, inner runs of white
    space made one space, upper-cased.  Accents are kept."""
    trimmed = F.regexp_replace(name, r"^\s+|\s+$", "")
    return F.upper(F.regexp_replace(trimmed, r"\s+", " "))


def display_time(ts: Column) -> Column:
    """A timestamp as ``dd/MM/yyyy HH:mm:ss`` text, wall clock as stored.

    The text form is rearranged, as Spark's own formatting would move times
    without a zone through the session's zone.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    part = lambda start, length: F.substring(text, start, length)
    return F.concat(part(9, 2), F.lit("/"), part(6, 2), F.lit("/"), part(1, 4), F.lit(" "), part(12, 8))


def wall_clock(moment: dt.datetime | None) -> Column:
    """A moment given by the caller, or now, as wall-clock time without a zone."""
    if moment is None:
        return F.current_timestamp().cast("timestamp_ntz")
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def clock_hour(ts: Column) -> Column:
    """The start of the clock hour of a time without zone."""
    return clock_minute(ts) - F.make_dt_interval(mins=F.minute(ts))


def clock_minute(ts: Column) -> Column:
    """The start of the clock minute of a time without zone."""
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts))
