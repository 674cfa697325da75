"""Finds personal data by form, and more of it by the labels it stands behind.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. They are also the seeds of a bootstrap: labels ("phone: ...") and
neighbouring words ("call ...") that mostly stand beside known values are
patterns to trust, values beside trusted patterns are believed and support
further patterns in turn, and so on over the graph of patterns and values.
Values beside patterns trusted at the end are reported too, so that a number
written in an unusual way is found where numbers are expected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.columns import per_text
from shelfcheck.llm.storage import written

#: In the order that decides between spans with equal starts.
KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: Share of known and believed values in the evidence on a label, and how many different ones it needs.
TRUST, MIN_SEEDS = 0.8, 5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and taking a run of digits also where no address follows, so that long runs are read once.
_IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[:=#]")
_LABEL = re.compile(r"([^\W\d_]{2,24}) ?$")
_OPENING = re.compile(r" ?[\"'(<]?")
# Groups of digits, some in brackets, joined by blanks, dots, hyphens or slashes.
_GROUP = r"(?:\([0-9][0-9 ./-]*+\)|[0-9]++)"
_NUMBER = re.compile(rf"(?<![\w./@-])\+?{_GROUP}(?:(?: ?[-/] ?|[ .\xa0])?+{_GROUP})*(?![./@_-]*\w)")
# It ends where another label or parameter begins, so that no text is read for two labels.
_VALUE = re.compile(r"(?:[^\s\"'()<>,;&=#:]|(?<![^\W\d_]):){3,}+")
#: Words before and behind a value. In a label made of them, "_" stands for the value.
_BEFORE = re.compile(r"(?:([^\W\d_]{1,24}) )?([^\W\d_]{2,24}) [\"'(<]?$")
_BEHIND = re.compile(r"[\"')>]? \(?([^\W\d_]{2,24})(?!\w)")
_MARKED = re.compile(r"[:=#] ?[\"'(<]?$")
# Dates, and four short groups as in versions and addresses.
_NO_PHONE = re.compile(r"[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

SPAN = "struct<kind: int, start: bigint, end: bigint>"
FIELD = "struct<label: string, value: string, start: bigint, end: bigint, kind: int, form: int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what has the form of personal data, in order."""
    found = [(a, b, 0) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if m[1] and all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda x: (x[0], x[2]))


def _value(text: str, start: int) -> tuple[int, int]:
    """Start and end of the value at ``start``, which may stand behind an opening bracket."""
    # "(030) 1234567" begins with its bracket, "(030 1234567)" behind it.
    if text[start - 1] == "(" and (number := _NUMBER.match(text, start - 1)) and number[0].find(")") < len(number[0]) - 1:
        return number.span()
    if (number := _NUMBER.match(text, start)) and len(number[0]) >= 3:
        return number.span()
    value = _VALUE.match(text, start)
    return start, start + len(value[0].rstrip(".:!?")) if value else start


def _form(value: str) -> int | None:
    """The kind that a value not known by its form could still be."""
    if "@" in value[1:-1]:
        return 0
    digits = sum(c.isdigit() for c in value)
    if 7 <= digits <= 15 and not any(c.isalpha() for c in value) and not _NO_PHONE.fullmatch(value):
        return 3
    return None


def _field(text: str, label: str, start: int, end: int, kind: int | None) -> dict:
    value = text[start:end]
    form = _form(value) if kind is None else kind
    # However a number is grouped, it is the same value.
    same = "".join(filter(str.isdigit, value)) if form in (2, 3) else value
    return {"label": label.lower(), "value": same, "start": start, "end": end, "kind": kind, "form": form}


def labelled_fields(text: str, base: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Values behind a word and a colon, equals or number sign; with their kind if they are in ``base``."""
    known = {start: (end, kind) for start, end, kind in reversed(base)}
    for mark in _MARK.finditer(text):
        label = _LABEL.search(text, max(0, mark.start() - 26), mark.start())
        if not label:
            continue
        start = _OPENING.match(text, mark.end()).end()
        end, kind = known.get(start, (start, None))
        if kind is None:
            start, end = _value(text, start)
        if end > start:
            yield _field(text, label[1], start, end, kind)


def neighbour_fields(text: str, base: list[tuple[int, int, int]]) -> Iterator[dict]:
    """What is in ``base`` and all other numbers, once for each pattern of words beside them."""
    spans, done = list(base), 0
    taken = sorted((start, end) for start, end, _ in base)
    for m in _NUMBER.finditer(text):
        while done < len(taken) and taken[done][1] <= m.start():
            done += 1
        if done == len(taken) or taken[done][0] >= m.end():
            # A number that is all in brackets stands inside them.
            inside = m[0][0] == "(" and m[0].find(")") == len(m[0]) - 1
            spans.append((m.start() + inside, m.end() - inside, None))
    for start, end, kind in spans:
        labels = []
        if not _MARKED.search(text, max(0, start - 3), start) and (words := _BEFORE.search(text, max(0, start - 52), start)):
            labels.append(f"{words[2]} _")
            if words[1]:
                labels.append(f"{words[1]} {words[2]} _")
        if word := _BEHIND.match(text, end):
            labels.append(f"_ {word[1]}")
        for label in labels:
            yield _field(text, label, start, end, kind)


def scan(text: str | None) -> dict:
    text = text or ""
    base = base_spans(text)
    return {
        "base": [{"kind": kind, "start": start, "end": end} for start, end, kind in base],
        "fields": [*labelled_fields(text, base), *neighbour_fields(text, base)],
    }


def trusted_labels(fields: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, min_seeds: int = MIN_SEEDS) -> DataFrame:
    """(label, kind) of the labels whose values are mostly known or believed.

    ``fields``: label, value, kind (null if not known by form) and form (the
    kind that the value could be). Different values that are known, or believed
    since they stand beside a trusted label, speak for a label; those that
    can't be personal data speak against it, and others that could be don't
    count. Values of another kind speak against a label of neighbouring words.
    """
    links = written(
        fields.groupBy("label", "value").agg(F.max("kind").alias("kind"), F.max("form").alias("form")), "labelled-values"
    )
    open_links = links.where("kind IS NULL AND form IS NOT NULL")
    believed, n_before = None, 0
    for _ in range(rounds):
        seen = links.select("label", "kind", "form")
        if believed is not None:
            seen = seen.where("kind IS NOT NULL OR form IS NULL").unionByName(
                open_links.join(believed, "value").select("label", F.col("belief").alias("kind"), "form")
            )
        counts = seen.groupBy("label").agg(
            F.array(*(F.count_if(F.col("kind") == k) for k in range(len(KINDS)))).alias("seeds"),
            F.count_if(F.col("form").isNull()).alias("against"),
        )
        most, every = F.array_max("seeds"), F.aggregate("seeds", F.lit(0).cast("long"), lambda a, b: a + b)
        backing = F.when(F.col("label").contains("_"), most).otherwise(every)
        labels = written(
            counts.where((backing >= min_seeds) & (backing >= trust * (every + F.col("against")))).select(
                "label", (F.array_position("seeds", most) - 1).cast("int").alias("kind")
            ),
            "labels",
        )
        n_labels = labels.count()
        if n_labels == n_before:
            break
        n_before = n_labels
        lent = open_links.join(labels.withColumnRenamed("kind", "belief"), "label").where("form = belief")
        believed = written(lent.groupBy("value").agg(F.min("belief").alias("belief")), "believed-values")
    return labels


def _beside(row: dict | None) -> list[dict]:
    """Those spans of ``more`` that overlap none of ``base``, in time proportional to their number."""
    if row is None:
        return []
    base = sorted((s["start"], s["end"]) for s in row["base"])
    fresh, at, reached = [], 0, 0
    for span in sorted(row["more"], key=lambda s: (s["end"], s["start"])):
        while at < len(base) and base[at][0] < span["end"]:
            reached = max(reached, base[at][1])
            at += 1
        if reached <= span["start"]:
            fresh.append(span)
    return fresh


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, spans) for each row's whole text.

    ``base``: what has the form of personal data, ``spans``: that and what
    trusted patterns add; arrays of struct(start, end, kind) in order, in code
    points, where ``kind`` indexes ``KINDS``. A null text has none. Repeated
    rows are each returned; other columns are left out.
    """
    read = per_text(lambda: scan, f"struct<base: array<{SPAN}>, fields: array<{FIELD}>>")
    found = written(
        docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
        .select("doc_id", "row", read(F.col("text")).alias("found"))
        .select("doc_id", "row", "found.*"),
        "personal-data",
    )
    fields = found.select("row", F.inline("fields"))
    unseen = fields.where("kind IS NULL").drop("kind")
    more = (
        unseen.join(trusted_labels(fields), "label")
        # Behind a label of its own any number or address counts, beside mere words only one of the right form.
        .where("IF(contains(label, '_'), form <=> kind, value RLIKE '[0-9@]')")
        .groupBy("row", "start", "end")
        .agg(F.min("kind").alias("kind"))
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )

    def ordered(spans):
        return F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"])))

    # A value that overlaps something known by its form adds nothing.
    beside = per_text(lambda: _beside, f"array<{SPAN}>")(F.when(F.col("more").isNotNull(), F.struct("base", "more")))
    fresh = F.coalesce("beside", F.array().cast(f"array<{SPAN}>"))
    return found.join(more, "row", "left").withColumn("beside", beside).select(
        "doc_id", ordered(F.col("base")).alias("base"), ordered(F.concat("base", fresh)).alias("spans")
    )
