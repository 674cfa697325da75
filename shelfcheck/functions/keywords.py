"""Keyword evidence in shelving text.

The audit rules look for format keywords in three lower-cased fields of a
copy: the call-number label (L), the shelving-location name (N) and the
circulation modifier (M). A test is an unanchored, case-sensitive regular
expression search; ``(^| )`` means "at the start of the text or after a
space (U+0020)". Keywords are substrings on purpose: ``lg`` matches
"belgium" and ``cas`` matches "display case".

Each test is evaluated once on the table that owns the field (labels on
call numbers, names on locations, modifiers on copies) and carried as a
boolean column named ``<field prefix>_<test>``, so the rules combine
booleans instead of re-running regular expressions per rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword patterns of the audit rules, searched in lower-cased text.
DVD = "(^| )dvd"
DVD_MOVIE_VIDEO = "(^| )dvd|movie|video"
VHS = "vhs"
VHS_MOVIE_VIDEO = "vhs|movie|video"
VIDEO = "(^| )dvd|vhs|video|movie"
MUSIC = "music"
MUSIC_LABEL = "music|(^| )folk|classical"
MUSIC_LABEL_VETO = "folktale"
MUSIC_LABEL_WIDE = "music|(^| )folk|readalong|singalong|classical"
MUSIC_LOCATION_WIDE = "music|singalong|readalong"
MUSIC_MODIFIER_WIDE = "music|cd"
LARGE_PRINT = "(^| )lp|large|lg|sight"
LARGE_PRINT_OR_SS = "(^| )lp|large|lg|sight|s\\.s\\."
AUDIO_LABEL = "cass|aud|disc|mus|(^| )cd|disk"
AUDIO_LOCATION = "cas|aud|disc|mus|(^| )cd|disk"

# Patterns searched in a record's space-joined icon formats (not lower-cased).
FORMAT_DVD = "dvd"
FORMAT_VHS = "vhs"
FORMAT_VIDEO = "dvd|vhs|blu"
FORMAT_MUSIC = "music"
FORMAT_LARGE_PRINT = "lpbook"
FORMAT_AUDIO = "music|casaudiobook|casmusic|cassette|cd|cdaudiobook|cdmusic|playaway|kit"

# Circulation modifiers that mark audio copies, compared exactly.
AUDIO_MODIFIERS = ("AudioBooks", "CD")

# Tests evaluated on each field, by test name.
LABEL_TESTS = {
    "dvd": DVD,
    "dvd_movie_video": DVD_MOVIE_VIDEO,
    "vhs": VHS,
    "vhs_movie_video": VHS_MOVIE_VIDEO,
    "video": VIDEO,
    "music": MUSIC_LABEL,
    "folktale": MUSIC_LABEL_VETO,
    "music_wide": MUSIC_LABEL_WIDE,
    "large_print": LARGE_PRINT,
    "large_print_ss": LARGE_PRINT_OR_SS,
    "audio": AUDIO_LABEL,
}
LOCATION_TESTS = {
    "dvd": DVD,
    "dvd_movie_video": DVD_MOVIE_VIDEO,
    "vhs": VHS,
    "vhs_movie_video": VHS_MOVIE_VIDEO,
    "video": VIDEO,
    "music": MUSIC,
    "music_wide": MUSIC_LOCATION_WIDE,
    "large_print": LARGE_PRINT,
    "large_print_ss": LARGE_PRINT_OR_SS,
    "audio": AUDIO_LOCATION,
}
MODIFIER_TESTS = {
    "dvd": DVD,
    "dvd_movie_video": DVD_MOVIE_VIDEO,
    "vhs": VHS,
    "vhs_movie_video": VHS_MOVIE_VIDEO,
    "video": VIDEO,
    "music": MUSIC,
    "music_wide": MUSIC_MODIFIER_WIDE,
}

LABEL = "l"
LOCATION = "n"
MODIFIER = "m"

#: All tests by field. A changed copy of it may be given to ``operators.facts.audit_facts``.
TESTS = {LABEL: LABEL_TESTS, LOCATION: LOCATION_TESTS, MODIFIER: MODIFIER_TESTS}


def matches(text: Column, pattern: str) -> Column:
    """Unanchored, case-sensitive regex search; NULL text gives NULL."""
    return text.rlike(pattern)


def keyword_tests(text: Column, prefix: str, tests: dict[str, str]) -> list[Column]:
    """One boolean column per test on ``lower(text)``, named ``prefix_test``."""
    # lower() turns the dotted capital I into two characters, which would part the word.
    lowered = F.lower(F.replace(text, F.lit("\u0130"), F.lit("i")))
    return [matches(lowered, pattern).alias(f"{prefix}_{name}") for name, pattern in tests.items()]


def kw(prefix: str, name: str) -> Column:
    """The precomputed keyword test ``name`` on field ``prefix``."""
    return F.col(f"{prefix}_{name}")


def any_field(name: str) -> Column:
    """L ~ p OR N ~ p OR M ~ p, three-valued."""
    return kw(LABEL, name) | kw(LOCATION, name) | kw(MODIFIER, name)


def format_matches(pattern: str) -> Column:
    """FMT ~ pattern on the record's joined icon formats."""
    return matches(F.col("format"), pattern)
