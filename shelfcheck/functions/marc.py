"""Flags read from raw MARCXML text.

The electronic-resource rules probe the record text directly rather than
parsing it: positions are counted in characters after the end of a tag's
opening text, attribute order matters, and only the 856 test ignores case.
``(?s)`` lets ``.`` run over newlines in pretty-printed records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcheck.functions.text import simple_lower

LEADER = "<leader>"
CONTROL_008 = 'tag="008">'
CONTROL_006 = 'tag="006">'
# An online-resource link field with indicators 4 and 0, compared in lower case.
LINK_856_40 = '<datafield tag="856" ind1="4" ind2="0">'

LEADER_AUDIO = "(?s)<leader>.{6}i"
LEADER_TEXT_TYPE = "(?s)<leader>.{6}[at]"
LEADER_TEXT_LEVEL = "(?s)<leader>.{7}[acdm]"
FORM_008_ONLINE = '(?s)tag="008">.{23}[oqs]'
FORM_006_ONLINE = '(?s)tag="006">.{6}[oqs]'


def char_after(marc: Column, marker: str, offset: int) -> Column:
    """The character ``offset`` places after the end of the first ``marker``.

    NULL when the marker is absent or the text ends first.
    """
    start = F.instr(marc, marker)
    position = start + F.lit(len(marker) + offset)
    char = F.substring(marc, position, F.lit(1))
    return F.when((start > 0) & (F.length(char) == 1), char)


def has_856_40(marc: Column) -> Column:
    return F.instr(F.lower(marc), LINK_856_40) > 0


def online(marc: Column) -> Column:
    return has_856_40(marc) & (marc.rlike(FORM_008_ONLINE) | marc.rlike(FORM_006_ONLINE))


def leader_audio(marc: Column) -> Column:
    return marc.rlike(LEADER_AUDIO)


def flag_columns(marc: Column) -> list[Column]:
    """Record-level flags the rules need; computed once per record."""
    is_online = online(marc)
    audio = leader_audio(marc)
    return [
        audio.alias("leader_audio"),
        (is_online & audio).alias("eaudio"),
        (is_online & marc.rlike(LEADER_TEXT_TYPE) & marc.rlike(LEADER_TEXT_LEVEL)).alias("etext"),
    ]


def _element(name: str, attributes: dict[str, str] | None = None) -> str:
    """A pattern for an element with these attribute values, in group 1 its content.

    Names may be in any case and attributes in any order; values must be equal.
    """
    wanted = "".join(
        rf"""(?=[^>]*\s(?i:{key})\s*=\s*["']{value}["'])""" for key, value in (attributes or {}).items()
    )
    return rf"(?s)<(?i:{name})\b{wanted}[^>]*>(.*?)</(?i:{name})\s*>"


def leader(marc: Column) -> Column:
    """The leader's text with all its blanks, empty if there is none."""
    return F.regexp_extract(marc, _element("leader"), 1)


def control_fields(marc: Column, tag: str) -> Column:
    """The texts of all control fields with this tag."""
    return F.regexp_extract_all(marc, F.lit(_element("controlfield", {"tag": tag})), 1)


def has_field(marc: Column, tag: str, ind1: str, ind2: str) -> Column:
    """Whether there is a data field with this tag and these indicators."""
    return marc.rlike(_element("datafield", {"tag": tag, "ind1": ind1, "ind2": ind2}))


def title(marc: Column) -> Column:
    """The record's title to compare with others: letters and digits of the first 245 field's
    subfields a, in lower case, all else one blank."""
    field = F.regexp_extract(marc, _element("datafield", {"tag": "245"}), 1)
    parts = F.array_join(F.regexp_extract_all(field, F.lit(_element("subfield", {"code": "a"})), 1), " ")
    plain = F.regexp_replace(parts, "&(lt|gt|amp|quot|apos);", " ")
    return F.btrim(F.regexp_replace(simple_lower(plain), r"[^\p{L}\p{Nd}]+", " "))
