"""The ten audit rules, held as data.

A rule names its report (the stem reviewers' dismissals are keyed by), a
scope (deleted and sentinel filters), one or two arms (the two directions of
a mismatch), the lookups a copy must find (location, staff accounts, a live
copy on the record), the columns its report shows and the order its
per-system cap follows. Rules are evaluated together in one pass over the
copy facts; each keeps its own filters, which differ on purpose.

Three-valued logic is kept: a NULL circulation modifier makes a test
unknown and the row drops unless another field decides it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcheck.functions import keywords as kwd
from shelfcheck.operators.facts import live

BY_BIB = "bib"
BY_RECENT_EDIT = "recent_edit"

# Lookups a rule may require.
LOCATION = "location"
CREATOR = "creator"
EDITOR = "editor"
BIB_CREATOR = "bib_creator"
BIB_EDITOR = "bib_editor"
LIVE_RECORD = "live_record"

LOOKUP_FLAGS = {
    LOCATION: "location_found",
    CREATOR: "creator_found",
    EDITOR: "editor_found",
    BIB_CREATOR: "bib_creator_found",
    BIB_EDITOR: "bib_editor_found",
    LIVE_RECORD: "record_has_live_copy",
}

USERS = ("creator_id", "creator_email", "editor_id", "editor_email")


@dataclass(frozen=True)
class Rule:
    """One audit report expressed over the copy facts."""

    report_name: str
    query_name: str
    scope: Callable[[], Column]
    arms: tuple[tuple[str, Callable[[], Column]], ...]
    requires: tuple[str, ...]
    columns: tuple[str, ...]
    order: str = BY_BIB
    # Record-level part of the condition; limits the live-copy lookup.
    description: str = field(default="", compare=False)

    def compile(self) -> "CompiledRule":
        """Build the rule's column expressions once."""
        scope = self.scope()
        arms = [(name, scope & arm()) for name, arm in self.arms]
        either = None
        for _, arm in arms:
            either = arm if either is None else either | arm
        flags = [F.col(LOOKUP_FLAGS[name]) for name in self.requires]
        met = F.lit(True)
        for flag in flags:
            met = met & flag
        names = F.array_compact(F.array(*[F.when(arm, F.lit(name)) for name, arm in arms]))
        return CompiledRule(self, either, names, met)


@dataclass(frozen=True)
class CompiledRule:
    """A rule's expressions: condition, met arm names and lookup test."""

    rule: Rule
    condition: Column
    arm_names: Column
    lookups_met: Column


def _bib_positive() -> Column:
    return F.col("bib_id") > 0


def _k(n: int) -> Column:
    return F.col("format_count") == n


def _l(name: str) -> Column:
    return kwd.kw(kwd.LABEL, name)


def _n(name: str) -> Column:
    return kwd.kw(kwd.LOCATION, name)


def _m(name: str) -> Column:
    return kwd.kw(kwd.MODIFIER, name)


def _audio_shelving() -> Column:
    return _l("audio") | _n("audio")


def _audio_modifier() -> Column:
    return F.col("circ_modifier").isin(*kwd.AUDIO_MODIFIERS)


DVD_MISMATCH = Rule(
    report_name="DVD-mismatch",
    query_name="dvd_mismatch",
    scope=lambda: live() & _bib_positive() & _k(1),
    arms=(
        ("A", lambda: kwd.any_field("dvd") & ~kwd.format_matches(kwd.FORMAT_DVD)),
        ("B", lambda: ~kwd.any_field("dvd_movie_video") & kwd.format_matches(kwd.FORMAT_DVD)),
    ),
    requires=(LOCATION, CREATOR, EDITOR),
    columns=("call_number_label", "format", *USERS, "library_name", "circ_lib"),
    description="DVD shelving evidence contradicts the record's single format",
)

VHS_MISMATCH = Rule(
    report_name="VHS-mismatch",
    query_name="vhs_mismatch",
    scope=lambda: live() & _bib_positive() & _k(1),
    arms=(
        ("A", lambda: kwd.any_field("vhs") & ~kwd.format_matches(kwd.FORMAT_VHS)),
        ("B", lambda: ~kwd.any_field("vhs_movie_video") & kwd.format_matches(kwd.FORMAT_VHS)),
    ),
    requires=(LOCATION, CREATOR, EDITOR),
    columns=("call_number_label", "format", *USERS, "library_name", "circ_lib"),
    description="VHS shelving evidence contradicts the record's single format",
)

VIDEO_MISMATCH = Rule(
    report_name="questionable-video-format-mismatches",
    query_name="video_mismatch",
    scope=lambda: live() & _bib_positive(),
    arms=(
        ("A", lambda: kwd.any_field("video") & (_k(0) | ~kwd.format_matches(kwd.FORMAT_VIDEO))),
        ("B", lambda: ~kwd.any_field("video") & kwd.format_matches(kwd.FORMAT_VIDEO)),
    ),
    requires=(LOCATION, CREATOR, EDITOR),
    columns=("call_number_label", "format", *USERS, "library_name", "circ_lib"),
    description="shelved as video on a record without a video format, or the reverse",
)

MUSIC_MISMATCH = Rule(
    report_name="questionable-music-format-mismatches",
    query_name="music_mismatch",
    scope=lambda: live() & _bib_positive(),
    arms=(
        (
            "A",
            lambda: ((_l("music") & ~_l("folktale")) | _n("music") | _m("music"))
            & (_k(0) | ~kwd.format_matches(kwd.FORMAT_MUSIC)),
        ),
        (
            "B",
            lambda: ~_l("music_wide") & ~_n("music_wide") & ~_m("music_wide") & kwd.format_matches(kwd.FORMAT_MUSIC),
        ),
    ),
    requires=(LOCATION,),
    columns=("call_number_label", "format", "circ_lib", "library_name"),
    description="shelved as music on a record without a music format, or the reverse",
)

LARGE_PRINT_ON_REGULAR_BIB = Rule(
    report_name="large-print-attached-to-non-large-print-bibs",
    query_name="large_print_on_regular_bib",
    scope=lambda: live() & _bib_positive(),
    arms=(
        (
            "all",
            lambda: (_l("large_print") | _n("large_print"))
            & (_k(0) | ~kwd.format_matches(kwd.FORMAT_LARGE_PRINT)),
        ),
    ),
    requires=(LOCATION, CREATOR),
    columns=("call_number_label", "format", "library_name", "circ_lib", "creator_id", "creator_email"),
    order=BY_RECENT_EDIT,
    description="shelved as large print on a record lacking the large-print format",
)

REGULAR_ON_LARGE_PRINT_BIB = Rule(
    report_name="not-large-print-but-are-attached-to-large-print-bibs",
    query_name="regular_on_large_print_bib",
    scope=lambda: live() & _bib_positive(),
    arms=(
        (
            "all",
            lambda: ~_l("large_print_ss") & ~_n("large_print_ss") & kwd.format_matches(kwd.FORMAT_LARGE_PRINT),
        ),
    ),
    requires=(LOCATION, CREATOR),
    columns=("call_number_label", "format", "circ_lib", "library_name", "creator_id", "creator_email"),
    order=BY_RECENT_EDIT,
    description="no large-print shelving evidence on a large-print record",
)

AUDIO_ON_NON_AUDIO_BIB = Rule(
    report_name="audio-not-attached-to-audio-bibs",
    query_name="audio_on_non_audio_bib",
    scope=lambda: live() & ~F.col("bib_deleted"),
    arms=(
        (
            "all",
            lambda: _audio_shelving()
            & _audio_modifier()
            & (F.col("format").isNull() | ~kwd.format_matches(kwd.FORMAT_AUDIO)),
        ),
    ),
    requires=(LOCATION, CREATOR, EDITOR),
    columns=("marc", "barcodes", *USERS, "circ_lib", "library_name"),
    description="audio copy (audiobook or CD modifier) on a record with no audio format",
)

NON_AUDIO_ON_AUDIO_BIB = Rule(
    report_name="not-audio-but-are-attached-to-audio-bibs",
    query_name="non_audio_on_audio_bib",
    scope=lambda: live() & ~F.col("bib_deleted") & _bib_positive(),
    arms=(("all", lambda: F.col("leader_audio") & ~_audio_shelving() & ~_audio_modifier()),),
    requires=(LOCATION, CREATOR, EDITOR),
    columns=("marc", "barcodes", *USERS, "circ_lib", "library_name"),
    description="non-audio copy on a record whose leader marks a sound recording",
)

EAUDIO_BIB_WITH_ITEMS = Rule(
    report_name="Electronic-Audiobook-MARC-with-physical-Items-attached",
    query_name="eaudio_bib_with_items",
    scope=lambda: ~F.col("bib_deleted"),
    arms=(("all", lambda: F.col("eaudio")),),
    requires=(BIB_CREATOR, BIB_EDITOR),
    columns=("circ_lib", "library_name"),
    description="copy attached to an online electronic-audiobook record, deleted copies included",
)

EBOOK_BIB_WITH_ITEMS = Rule(
    report_name="items-that-are-attached-to-deleted-bibs",
    query_name="ebook_bib_with_items",
    scope=lambda: ~F.col("copy_deleted") & ~F.col("bib_deleted") & _bib_positive() & (F.col("bib_editor") != 1),
    arms=(("all", lambda: F.col("etext")),),
    requires=(LOCATION, BIB_EDITOR, LIVE_RECORD),
    columns=("call_number_label", "format", "library_name", "circ_lib", "deletor_id", "deletor_email"),
    description="live copy attached to a live online electronic-text record not last edited by user 1",
)

BUILT_IN_RULES: tuple[Rule, ...] = (
    DVD_MISMATCH,
    VHS_MISMATCH,
    VIDEO_MISMATCH,
    MUSIC_MISMATCH,
    LARGE_PRINT_ON_REGULAR_BIB,
    REGULAR_ON_LARGE_PRINT_BIB,
    AUDIO_ON_NON_AUDIO_BIB,
    NON_AUDIO_ON_AUDIO_BIB,
    EAUDIO_BIB_WITH_ITEMS,
    EBOOK_BIB_WITH_ITEMS,
)

REPORT_NAMES: tuple[str, ...] = tuple(rule.report_name for rule in BUILT_IN_RULES)


def rule_by_query(name: str) -> Rule:
    for rule in BUILT_IN_RULES:
        if rule.query_name == name:
            return rule
    raise KeyError(name)


def title(report_name: Column) -> Column:
    """A report's title: its stem with every '-' replaced by a space."""
    return F.translate(report_name, "-", " ")
