"""DuckDB SQL stating what several jobs return, used to check them.

Written independently of the Spark plans: the organisation tree is a
recursive walk down from the root, formats are a ``string_agg``, each rule is
its own query with ``EXISTS`` lookups, and caps use ``QUALIFY``. Tables are
registered under their own names. ``regexp_matches`` is an unanchored search
and returns NULL on NULL text, like the rules' three-valued tests.
"""

from __future__ import annotations

# Organisation units reachable from the root, with depth and system.
_TREE = """
tree(org_id, depth, system_id) AS (
  SELECT id, 0, CAST(NULL AS BIGINT) FROM org_unit WHERE id = 1
  UNION ALL
  SELECT o.id, t.depth + 1, CASE WHEN t.depth = 0 THEN o.id ELSE t.system_id END
  FROM org_unit o JOIN tree t ON o.parent_ou = t.org_id
)"""

_FORMATS = """
fmt AS (
  SELECT id AS bib_id, count(*) AS k, string_agg(value, ' ' ORDER BY value) AS format
  FROM record_attr_flat WHERE attr = 'icon_format' GROUP BY id
)"""

_FACTS = """
f AS (
  SELECT ac.id AS copy_id, acn.record AS bib_id, acn.id AS call_number_id, acn.label,
         ac.location AS location_id, acl.name AS location_name, ac.circ_modifier, ac.circ_lib,
         ac.barcode, ac.deleted AS copy_deleted, acn.deleted AS cn_deleted, bre.deleted AS bib_deleted,
         bre.editor AS bib_editor, bre.creator AS bib_creator, ac.edit_date, ac.creator, ac.editor,
         coalesce(fmt.k, 0) AS format_count, fmt.format, bre.marc,
         acl.id IS NOT NULL AS loc_ok,
         lower(acn.label) AS l, lower(acl.name) AS n, lower(ac.circ_modifier) AS m,
         NOT ac.deleted AND NOT acn.deleted AS live
  FROM item_copy ac
  JOIN call_number acn ON acn.id = ac.call_number
  JOIN record_entry bre ON bre.id = acn.record
  LEFT JOIN copy_location acl ON acl.id = ac.location
  LEFT JOIN fmt ON fmt.bib_id = bre.id
)"""

_ONLINE = (
    "(strpos(lower(marc), '<datafield tag=\"856\" ind1=\"4\" ind2=\"0\">') > 0 "
    "AND (regexp_matches(marc, '(?s)tag=\"008\">.{23}[oqs]') OR regexp_matches(marc, '(?s)tag=\"006\">.{6}[oqs]')))"
)


def _any(pattern: str) -> str:
    return f"(regexp_matches(l, '{pattern}') OR regexp_matches(n, '{pattern}') OR regexp_matches(m, '{pattern}'))"


def _user(column: str) -> str:
    return f"EXISTS (SELECT 1 FROM usr u WHERE u.id = f.{column})"


# Qualifying condition of each report, by report name.
RULE_WHERE = {
    "DVD-mismatch": f"""live AND bib_id > 0 AND format_count = 1 AND loc_ok AND {_user('creator')} AND {_user('editor')}
      AND (({_any('(^| )dvd')} AND NOT regexp_matches(format, 'dvd'))
        OR (NOT {_any('(^| )dvd|movie|video')} AND regexp_matches(format, 'dvd')))""",
    "VHS-mismatch": f"""live AND bib_id > 0 AND format_count = 1 AND loc_ok AND {_user('creator')} AND {_user('editor')}
      AND (({_any('vhs')} AND NOT regexp_matches(format, 'vhs'))
        OR (NOT {_any('vhs|movie|video')} AND regexp_matches(format, 'vhs')))""",
    "questionable-video-format-mismatches": f"""live AND bib_id > 0 AND loc_ok AND {_user('creator')} AND {_user('editor')}
      AND (({_any('(^| )dvd|vhs|video|movie')} AND (format_count = 0 OR NOT regexp_matches(format, 'dvd|vhs|blu')))
        OR (NOT {_any('(^| )dvd|vhs|video|movie')} AND regexp_matches(format, 'dvd|vhs|blu')))""",
    "questionable-music-format-mismatches": """live AND bib_id > 0 AND loc_ok
      AND ((((regexp_matches(l, 'music|(^| )folk|classical') AND NOT regexp_matches(l, 'folktale'))
             OR regexp_matches(n, 'music') OR regexp_matches(m, 'music'))
            AND (format_count = 0 OR NOT regexp_matches(format, 'music')))
        OR (NOT regexp_matches(l, 'music|(^| )folk|readalong|singalong|classical')
            AND NOT regexp_matches(n, 'music|singalong|readalong') AND NOT regexp_matches(m, 'music|cd')
            AND regexp_matches(format, 'music')))""",
    "large-print-attached-to-non-large-print-bibs": f"""live AND bib_id > 0 AND loc_ok AND {_user('creator')}
      AND (regexp_matches(l, '(^| )lp|large|lg|sight') OR regexp_matches(n, '(^| )lp|large|lg|sight'))
      AND (format_count = 0 OR NOT regexp_matches(format, 'lpbook'))""",
    "not-large-print-but-are-attached-to-large-print-bibs": f"""live AND bib_id > 0 AND loc_ok AND {_user('creator')}
      AND NOT regexp_matches(l, '(^| )lp|large|lg|sight|s\\.s\\.') AND NOT regexp_matches(n, '(^| )lp|large|lg|sight|s\\.s\\.')
      AND regexp_matches(format, 'lpbook')""",
    "audio-not-attached-to-audio-bibs": f"""live AND NOT bib_deleted AND loc_ok AND {_user('creator')} AND {_user('editor')}
      AND (regexp_matches(l, 'cass|aud|disc|mus|(^| )cd|disk') OR regexp_matches(n, 'cas|aud|disc|mus|(^| )cd|disk'))
      AND circ_modifier IN ('AudioBooks', 'CD')
      AND (format IS NULL OR NOT regexp_matches(format, 'music|casaudiobook|casmusic|cassette|cd|cdaudiobook|cdmusic|playaway|kit'))""",
    "not-audio-but-are-attached-to-audio-bibs": f"""live AND NOT bib_deleted AND bib_id > 0 AND loc_ok AND {_user('creator')} AND {_user('editor')}
      AND regexp_matches(marc, '(?s)<leader>.{{6}}i')
      AND NOT (regexp_matches(l, 'cass|aud|disc|mus|(^| )cd|disk') OR regexp_matches(n, 'cas|aud|disc|mus|(^| )cd|disk'))
      AND circ_modifier NOT IN ('AudioBooks', 'CD')""",
    "Electronic-Audiobook-MARC-with-physical-Items-attached": f"""NOT bib_deleted AND {_user('bib_creator')} AND {_user('bib_editor')}
      AND {_ONLINE} AND regexp_matches(marc, '(?s)<leader>.{{6}}i')""",
    "items-that-are-attached-to-deleted-bibs": f"""NOT copy_deleted AND NOT bib_deleted AND bib_id > 0 AND bib_editor <> 1
      AND loc_ok AND {_user('bib_editor')}
      AND {_ONLINE} AND regexp_matches(marc, '(?s)<leader>.{{6}}[at]') AND regexp_matches(marc, '(?s)<leader>.{{7}}[acdm]')
      AND EXISTS (SELECT 1 FROM call_number c2 JOIN item_copy i2 ON i2.call_number = c2.id
                  WHERE c2.record = f.bib_id AND NOT c2.deleted AND NOT i2.deleted)""",
}

_FLAGGED_ALL = "\n  UNION ALL\n".join(
    f"  SELECT '{name}' AS report_name, copy_id, bib_id, circ_lib FROM f WHERE {where}"
    for name, where in RULE_WHERE.items()
)

_FLAGGED = f"""
flagged AS (
  SELECT x.report_name, x.copy_id, x.bib_id, t.system_id
  FROM (
{_FLAGGED_ALL}
  ) x JOIN tree t ON t.org_id = x.circ_lib
  WHERE t.system_id IS NOT NULL
)"""

_LEGACY_STATEMENT = r"(?is)insert\s+into\s+ignore_list\s+values\s*([^;]*);?"
_LEGACY_TUPLE = r"\(\s*'([^']*)'\s*,([^,()]*),([^,()]*)\)".replace("'", "''")


def _int(token: str) -> str:
    return f"CASE WHEN regexp_full_match({token}, '-?[0-9]+') THEN TRY_CAST({token} AS BIGINT) END"


_LEGACY = f"""
legacy_values AS (
  SELECT file_name, unnest(regexp_extract_all(body, '{_LEGACY_STATEMENT}', 1)) AS v FROM ignore_files
),
legacy_tuples AS (
  SELECT file_name, unnest(regexp_extract_all(v, '{_LEGACY_TUPLE}', 0)) AS t FROM legacy_values
),
legacy AS (
  SELECT file_name,
         regexp_extract(t, '{_LEGACY_TUPLE}', 1) AS report_name,
         {_int(f"trim(regexp_extract(t, '{_LEGACY_TUPLE}', 2), ' ' || chr(9) || chr(13) || chr(10))")} AS system_id,
         {_int(f"trim(regexp_extract(t, '{_LEGACY_TUPLE}', 3), ' ' || chr(9) || chr(13) || chr(10))")} AS copy_id,
         CAST(strptime(substr(file_name, 1, 14), '%Y%m%d%H%M%S') AS TIMESTAMP) AS submitted_at
  FROM legacy_tuples
)"""

_EFFECTIVE = f"""{_LEGACY},
effective AS (
  SELECT report_name, system_id, copy_id, count(*) AS entries, min(submitted_at) AS first_submitted_at
  FROM (SELECT report_name, system_id, copy_id, submitted_at FROM ignore_list
        UNION ALL SELECT report_name, system_id, copy_id, submitted_at FROM legacy) e
  WHERE report_name IS NOT NULL AND system_id IS NOT NULL AND copy_id IS NOT NULL
  GROUP BY report_name, system_id, copy_id
)"""


def _with(*parts: str) -> str:
    return "WITH RECURSIVE " + ",".join(parts)


FLAGGED_COPIES_SQL = _with(_TREE, _FORMATS, _FACTS, _FLAGGED) + """
SELECT report_name, copy_id, bib_id, system_id FROM flagged"""

ITEM_FACTS_SQL = _with(_FORMATS, _FACTS) + """
SELECT copy_id, bib_id, call_number_id, label, location_id, location_name, circ_modifier, circ_lib, barcode,
       copy_deleted, cn_deleted, bib_deleted, bib_editor, edit_date, CAST(format_count AS BIGINT) AS format_count, format
FROM f"""

BIB_FORMATS_SQL = _with(_FORMATS) + """
SELECT bib_id, format, CAST(k AS BIGINT) AS format_count FROM fmt"""

SINGLE_FORMAT_BIBS_SQL = _with(_FORMATS) + """
SELECT bib_id, format, CAST(k AS BIGINT) AS format_count FROM fmt WHERE k = 1"""

BIBS_WITHOUT_FORMAT_SQL = """
SELECT id AS bib_id, deleted FROM record_entry r
WHERE NOT EXISTS (SELECT 1 FROM record_attr_flat a WHERE a.id = r.id AND a.attr = 'icon_format')"""

LIVE_HOLDINGS_SQL = """
SELECT ac.id AS copy_id, acn.id AS call_number_id, acn.record AS bib_id, ac.circ_lib
FROM item_copy ac JOIN call_number acn ON acn.id = ac.call_number
WHERE NOT ac.deleted AND NOT acn.deleted"""

BIBS_WITH_LIVE_ITEMS_SQL = """
SELECT r.id AS bib_id, count(*) AS live_copies
FROM record_entry r JOIN call_number acn ON acn.record = r.id JOIN item_copy ac ON ac.call_number = acn.id
WHERE NOT acn.deleted AND NOT ac.deleted
GROUP BY r.id"""


def _char_after(marker: str, offset: int) -> str:
    pos = f"strpos(marc, '{marker}')"
    char = f"substr(marc, {pos} + {len(marker) + offset}, 1)"
    return f"CASE WHEN {pos} > 0 AND length({char}) = 1 THEN {char} END"


MARC_FLAGS_SQL = f"""
SELECT id AS bib_id, deleted,
       {_char_after('<leader>', 6)} AS leader_type,
       {_char_after('<leader>', 7)} AS leader_level,
       {_char_after('tag="008">', 23)} AS form_008,
       {_char_after('tag="006">', 6)} AS form_006,
       strpos(lower(marc), '<datafield tag="856" ind1="4" ind2="0">') > 0 AS has_856_40,
       {_ONLINE} AS online,
       {_ONLINE} AND regexp_matches(marc, '(?s)<leader>.{{6}}i') AS eaudio,
       {_ONLINE} AND regexp_matches(marc, '(?s)<leader>.{{6}}[at]') AND regexp_matches(marc, '(?s)<leader>.{{7}}[acdm]') AS etext
FROM record_entry"""

KEYWORD_EVIDENCE_SQL = _with(_FORMATS, _FACTS) + f"""
SELECT copy_id,
       {_any('(^| )dvd')} AS dvd,
       {_any('vhs')} AS vhs,
       {_any('(^| )dvd|vhs|video|movie')} AS video,
       (regexp_matches(l, 'music|(^| )folk|classical') AND NOT regexp_matches(l, 'folktale'))
         OR regexp_matches(n, 'music') OR regexp_matches(m, 'music') AS music,
       regexp_matches(l, '(^| )lp|large|lg|sight') OR regexp_matches(n, '(^| )lp|large|lg|sight') AS large_print,
       regexp_matches(l, 'cass|aud|disc|mus|(^| )cd|disk') OR regexp_matches(n, 'cas|aud|disc|mus|(^| )cd|disk') AS audio
FROM f WHERE loc_ok"""

STAFF_ATTRIBUTION_SQL = """
SELECT ac.id AS copy_id, ac.creator AS creator_id, c.id IS NOT NULL AS creator_found, c.email AS creator_email,
       ac.editor AS editor_id, e.id IS NOT NULL AS editor_found, e.email AS editor_email
FROM item_copy ac LEFT JOIN usr c ON c.id = ac.creator LEFT JOIN usr e ON e.id = ac.editor"""

ASSIGN_SYSTEM_SQL = _with(_TREE) + """
SELECT ac.id AS copy_id, ac.circ_lib, t.system_id, s.shortname AS system_shortname
FROM item_copy ac LEFT JOIN tree t ON t.org_id = ac.circ_lib LEFT JOIN org_unit s ON s.id = t.system_id"""

ORG_ANCESTOR_AT_DEPTH_SQL = _with(_TREE) + """
SELECT org_id, CAST(depth AS INTEGER) AS depth, system_id AS ancestor_id FROM tree WHERE depth >= 1"""

ORG_DIRECTORY_SQL = _with(_TREE) + """
SELECT o.id AS org_id, o.name, o.shortname, o.parent_ou, CAST(t.depth AS INTEGER) AS depth, t.system_id,
       s.shortname AS system_shortname
FROM org_unit o LEFT JOIN tree t ON t.org_id = o.id LEFT JOIN org_unit s ON s.id = t.system_id"""

LEGACY_IGNORE_IMPORT_SQL = "WITH " + _LEGACY.strip() + """
SELECT file_name, report_name, system_id, copy_id, submitted_at FROM legacy"""

IGNORE_LIST_LOAD_SQL = "WITH " + _EFFECTIVE.strip() + """
SELECT report_name, system_id, copy_id, CAST(entries AS BIGINT) AS entries, first_submitted_at FROM effective"""

IGNORE_LIST_DUPLICATES_SQL = """
SELECT report_name, system_id, copy_id, count(*) AS entries, min(submitted_at) AS first_submitted_at,
       max(submitted_at) AS last_submitted_at
FROM ignore_list GROUP BY report_name, system_id, copy_id HAVING count(*) >= 2"""

IGNORE_LIST_COMPACTION_SQL = """
SELECT report_name, system_id, copy_id, min(submitted_at) AS submitted_at
FROM ignore_list
WHERE report_name IS NOT NULL AND system_id IS NOT NULL AND copy_id IS NOT NULL
GROUP BY report_name, system_id, copy_id"""

_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"

FEEDBACK_TO_IGNORE_ROWS_SQL = f"""
SELECT trim(s.report_name, {_BLANKS}) AS report_name,
       {_int(f"trim(s.system_id, {_BLANKS})")} AS system_id,
       {_int(f"trim(e.element, {_BLANKS})")} AS copy_id,
       s.submitted_at
FROM ignore_submissions s, unnest(s.copy_ids) AS e(element)
WHERE s.report_name IS NOT NULL AND length(trim(s.report_name, {_BLANKS})) > 0
  AND {_int(f"trim(s.system_id, {_BLANKS})")} IS NOT NULL
  AND {_int(f"trim(e.element, {_BLANKS})")} IS NOT NULL"""

AUDIT_UNCAPPED_SQL = _with(_TREE, _FORMATS, _FACTS, _FLAGGED, _EFFECTIVE.strip()) + """
SELECT x.report_name, x.system_id, x.bib_id, x.copy_id,
       CASE WHEN x.report_name IN ('audio-not-attached-to-audio-bibs', 'not-audio-but-are-attached-to-audio-bibs',
                                   'Electronic-Audiobook-MARC-with-physical-Items-attached') THEN NULL ELSE f.label END
         AS call_number_label,
       CASE WHEN x.report_name IN ('audio-not-attached-to-audio-bibs', 'not-audio-but-are-attached-to-audio-bibs',
                                   'Electronic-Audiobook-MARC-with-physical-Items-attached') THEN NULL ELSE f.format END
         AS format,
       o.name AS library_name, f.circ_lib
FROM flagged x JOIN f ON f.copy_id = x.copy_id JOIN org_unit o ON o.id = f.circ_lib
WHERE NOT EXISTS (SELECT 1 FROM effective e WHERE e.report_name = x.report_name AND e.copy_id = x.copy_id)"""

# The columns each report shows after system_id, row_no, bib_id, copy_id,
# with the SQL that produces them from the facts (f), library (o) and users.
_USERS = "f.creator AS creator_id, cu.email AS creator_email, f.editor AS editor_id, eu.email AS editor_email"
REPORT_SELECT = {
    "DVD-mismatch": f"f.label AS call_number_label, f.format, {_USERS}, o.name AS library_name, f.circ_lib",
    "VHS-mismatch": f"f.label AS call_number_label, f.format, {_USERS}, o.name AS library_name, f.circ_lib",
    "questionable-video-format-mismatches": f"f.label AS call_number_label, f.format, {_USERS}, o.name AS library_name, f.circ_lib",
    "questionable-music-format-mismatches": "f.label AS call_number_label, f.format, f.circ_lib, o.name AS library_name",
    "large-print-attached-to-non-large-print-bibs": "f.label AS call_number_label, f.format, o.name AS library_name, f.circ_lib, f.creator AS creator_id, cu.email AS creator_email",
    "not-large-print-but-are-attached-to-large-print-bibs": "f.label AS call_number_label, f.format, f.circ_lib, o.name AS library_name, f.creator AS creator_id, cu.email AS creator_email",
    "audio-not-attached-to-audio-bibs": f"f.marc, f.barcode AS barcodes, {_USERS}, f.circ_lib, o.name AS library_name",
    "not-audio-but-are-attached-to-audio-bibs": f"f.marc, f.barcode AS barcodes, {_USERS}, f.circ_lib, o.name AS library_name",
    "Electronic-Audiobook-MARC-with-physical-Items-attached": "f.circ_lib, o.name AS library_name",
    "items-that-are-attached-to-deleted-bibs": "f.label AS call_number_label, f.format, o.name AS library_name, f.circ_lib, f.bib_editor AS deletor_id, du.email AS deletor_email",
}
RECENT_EDIT_REPORTS = ("large-print-attached-to-non-large-print-bibs", "not-large-print-but-are-attached-to-large-print-bibs")


def report_sql(report_name: str, limit: int = 15) -> str:
    """One report: flagged copies per system, dismissed ones removed, capped."""
    order = (
        "f.edit_date DESC NULLS FIRST, f.copy_id" if report_name in RECENT_EDIT_REPORTS else "f.bib_id, f.copy_id"
    )
    return _with(_TREE, _FORMATS, _FACTS, _EFFECTIVE.strip()) + f"""
SELECT t.system_id, CAST(row_number() OVER (PARTITION BY t.system_id ORDER BY {order}) AS INTEGER) AS row_no,
       f.bib_id, f.copy_id, {REPORT_SELECT[report_name]}
FROM f
JOIN tree t ON t.org_id = f.circ_lib AND t.system_id IS NOT NULL
JOIN org_unit o ON o.id = f.circ_lib
LEFT JOIN usr cu ON cu.id = f.creator
LEFT JOIN usr eu ON eu.id = f.editor
LEFT JOIN usr du ON du.id = f.bib_editor
WHERE {RULE_WHERE[report_name]}
  AND NOT EXISTS (SELECT 1 FROM effective e WHERE e.report_name = '{report_name}' AND e.copy_id = f.copy_id)
QUALIFY row_no <= {int(limit)}"""


REPORT_QUERIES = {
    "dvd_mismatch": "DVD-mismatch",
    "vhs_mismatch": "VHS-mismatch",
    "video_mismatch": "questionable-video-format-mismatches",
    "music_mismatch": "questionable-music-format-mismatches",
    "large_print_on_regular_bib": "large-print-attached-to-non-large-print-bibs",
    "regular_on_large_print_bib": "not-large-print-but-are-attached-to-large-print-bibs",
    "audio_on_non_audio_bib": "audio-not-attached-to-audio-bibs",
    "non_audio_on_audio_bib": "not-audio-but-are-attached-to-audio-bibs",
    "eaudio_bib_with_items": "Electronic-Audiobook-MARC-with-physical-Items-attached",
    "ebook_bib_with_items": "items-that-are-attached-to-deleted-bibs",
}

BY_QUERY: dict[str, str] = {
    "item_facts": ITEM_FACTS_SQL,
    "live_holdings": LIVE_HOLDINGS_SQL,
    "bib_formats": BIB_FORMATS_SQL,
    "single_format_bibs": SINGLE_FORMAT_BIBS_SQL,
    "bibs_without_format": BIBS_WITHOUT_FORMAT_SQL,
    "bibs_with_live_items": BIBS_WITH_LIVE_ITEMS_SQL,
    "marc_flags": MARC_FLAGS_SQL,
    "keyword_evidence": KEYWORD_EVIDENCE_SQL,
    "staff_attribution": STAFF_ATTRIBUTION_SQL,
    "assign_system": ASSIGN_SYSTEM_SQL,
    "org_ancestor_at_depth": ORG_ANCESTOR_AT_DEPTH_SQL,
    "org_directory": ORG_DIRECTORY_SQL,
    "flagged_copies": FLAGGED_COPIES_SQL,
    "audit_uncapped": AUDIT_UNCAPPED_SQL,
    "legacy_ignore_import": LEGACY_IGNORE_IMPORT_SQL,
    "ignore_list_load": IGNORE_LIST_LOAD_SQL,
    "ignore_list_duplicates": IGNORE_LIST_DUPLICATES_SQL,
    "ignore_list_compaction": IGNORE_LIST_COMPACTION_SQL,
    "feedback_to_ignore_rows": FEEDBACK_TO_IGNORE_ROWS_SQL,
    **{query: report_sql(name) for query, name in REPORT_QUERIES.items()},
}
