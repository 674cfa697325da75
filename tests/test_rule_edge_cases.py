"""Hand-worked rows, one live copy on its own record each, and the reports
that must flag them."""

import pytest
from pyspark.sql import functions as F

from builder import CatalogBuilder
from shelfcheck.operators import findings as fnd

DVD = "DVD-mismatch"
VHS = "VHS-mismatch"
VIDEO = "questionable-video-format-mismatches"
MUSIC = "questionable-music-format-mismatches"
LP = "large-print-attached-to-non-large-print-bibs"
REG = "not-large-print-but-are-attached-to-large-print-bibs"
AUDIO = "audio-not-attached-to-audio-bibs"
NONAUDIO = "not-audio-but-are-attached-to-audio-bibs"
EAUDIO = "Electronic-Audiobook-MARC-with-physical-Items-attached"
ETEXT = "items-that-are-attached-to-deleted-bibs"

CASES = [
    ("clean", {}, set()),
    ("dvd label", {"label": "DVD 1"}, {DVD, VIDEO}),
    ("dvd not at word start", {"label": "JDVD"}, set()),
    ("no format row", {"label": "DVD 1", "formats": ()}, {VIDEO}),
    ("several format rows", {"label": "DVD 1", "formats": ("book", "ebook")}, {VIDEO}),
    ("one null format value", {"label": "DVD 1", "formats": (None,)}, set()),
    ("dvd record", {"formats": ("dvd",)}, {DVD, VIDEO}),
    ("null modifier silences reverse arm", {"formats": ("dvd",), "modifier": None}, set()),
    ("null modifier keeps forward arm", {"label": "DVD 1", "modifier": None}, {DVD, VIDEO}),
    ("movie location excuses", {"location": "Movies", "formats": ("dvd",)}, set()),
    ("wrong kind of video", {"label": "VHS 1", "formats": ("dvd",)}, {DVD, VHS}),
    ("sentinel record", {"label": "DVD 1", "bib_id": -1}, set()),
    ("deleted record still audited", {"label": "DVD 1", "bib_deleted": True}, {DVD, VIDEO}),
    ("folktale veto", {"label": "FOLKTALE MUSIC"}, set()),
    ("veto covers only the label", {"label": "FOLKTALE", "location": "Music"}, {MUSIC}),
    ("music record", {"formats": ("cdmusic",)}, {MUSIC}),
    ("cd modifier excuses", {"formats": ("cdmusic",), "modifier": "CD"}, set()),
    ("lg substring", {"label": "BELGIUM"}, {LP}),
    ("large print record", {"formats": ("lpbook",)}, {REG}),
    ("s.s. excuses", {"label": "S.S. 1", "formats": ("lpbook",)}, set()),
    ("cas substring", {"location": "Display Case", "modifier": "CD"}, {AUDIO}),
    ("modifier list is case-sensitive", {"location": "Display Case", "modifier": "cd"}, set()),
    ("null format allowed", {"label": "CD 1", "modifier": "CD", "formats": (None,)}, {AUDIO}),
    ("audio leader", {"leader": "im"}, {NONAUDIO}),
    ("deleted copy reported", {"leader": "im", "online": True, "copy_deleted": True}, {EAUDIO}),
    ("live electronic text", {"online": True}, {ETEXT}),
    ("deleted electronic text", {"online": True, "bib_deleted": True}, set()),
    ("batch-loaded electronic text", {"online": True, "bib_editor": 1}, set()),
]


@pytest.fixture(scope="module")
def flagged(spark):
    builder = CatalogBuilder()
    ids = {name: builder.copy(**changes) for name, changes, _ in CASES}
    rows = fnd.flag(builder.catalog(spark)).groupBy("copy_id").agg(F.collect_set("report_name").alias("r")).collect()
    by_copy = {row["copy_id"]: set(row["r"]) for row in rows}
    return {name: by_copy.get(ids[name], set()) for name in ids}


@pytest.mark.parametrize("name,changes,expected", CASES, ids=[c[0] for c in CASES])
def test_case(flagged, name, changes, expected):
    assert flagged[name] == expected
