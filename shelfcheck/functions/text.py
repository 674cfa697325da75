"""Validation of text typed by reviewers or found in legacy files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of form fields: space, tab, CR and LF.
FORM_BLANKS = " \t\r\n"
INTEGER_LITERAL = "^-?[0-9]+$"


def strip_blanks(text: Column) -> Column:
    return F.btrim(text, F.lit(FORM_BLANKS))


def integer_or_null(text: Column) -> Column:
    """BIGINT when ``text`` is an optional '-' then ASCII digits within range."""
    return F.when(text.rlike(INTEGER_LITERAL), text.try_cast("bigint"))


def simple_lower(text: Column) -> Column:
    """Lower case letter by letter, so that no letter depends on its neighbours or becomes two."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def html_escape(text: Column) -> Column:
    """Escape & < > " ' for an HTML cell; NULL becomes an empty cell."""
    escaped = F.coalesce(text, F.lit(""))
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        escaped = F.replace(escaped, F.lit(char), F.lit(entity))
    return escaped
