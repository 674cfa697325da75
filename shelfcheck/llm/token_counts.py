"""Token counts that follow edits without encoding whole documents again.

A text is cut into segments at blanks where a token always starts. Their
counts are the leaves of a segment tree. An edit encodes only the segments it
touches and a little context, then corrects the sums above them. The leaves can
be stored beside the text for the next edits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.columns import per_text
from shelfcheck.llm.tokens import WIDTH, Encoder

SEGMENT = 512
#: A blank between two other characters, where a token always starts.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def segments(text: str, length: int = SEGMENT) -> list[str]:
    """``text`` cut at safe blanks into parts of about ``length`` characters."""
    parts, start = [], 0
    while len(text) - start > length and (cut := _CUT.search(text, start + length)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


@dataclass
class CountTree:
    """Characters and tokens of segments (``leaves``) and, for each level
    above, of pairs of what lies below; the last level is the whole text."""

    levels: list[list[tuple[int, int]]] = field(default_factory=list)
    encoded: int = 0

    @classmethod
    def of(cls, text: str, count: Callable[[str], int], length: int = SEGMENT) -> CountTree:
        return cls([[(len(part), count(part)) for part in segments(text, length)]])._summed(0, None)

    @property
    def total(self) -> int:
        return self.levels[-1][0][1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts."""
        at, start = 0, 0
        for level in reversed(self.levels[:-1]):
            at *= 2
            if at + 1 < len(level) and start + level[at][0] <= position:
                start += level[at][0]
                at += 1
        return at, start

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int], length: int = SEGMENT) -> str:
        """Replace ``text[start:end]`` by ``new`` and correct the counts; return the new text."""
        # A cut depends on one character before it and two behind.
        first, begin = self.find(max(0, start - 2))
        last, last_start = self.find(min(len(text) - 1, end + 1) if text else 0)
        stop = last_start + self.levels[0][last][0]
        middle = text[begin:start] + new + text[end:stop]
        changed = [(len(part), count(part)) for part in segments(middle, length)] if middle else []
        self.encoded += len(middle)
        leaves = self.levels[0]
        same = len(changed) == last + 1 - first
        leaves[first : last + 1] = changed
        if not leaves:
            leaves.append((0, 0))
        # With as many leaves as before, only the sums above the changed ones differ.
        self._summed(first, last if same else None)
        return text[:start] + new + text[end:]

    def _summed(self, first: int, last: int | None) -> CountTree:
        """Correct the sums above the leaves ``first`` to ``last``, or to the end."""
        depth = 0
        while len(below := self.levels[depth]) > 1:
            depth += 1
            if depth == len(self.levels):
                self.levels.append([])
            first //= 2
            last = None if last is None else last // 2
            until = (len(below) + 1) // 2 if last is None else last + 1
            sums = [tuple(map(sum, zip(*below[2 * k : 2 * k + 2], strict=True))) for k in range(first, until)]
            self.levels[depth][first : until if last is not None else None] = sums
        del self.levels[depth + 1 :]
        return self


def count_after_edits(encoder: Encoder, text: str | None, edits: Iterable, leaves: Iterable | None = None) -> dict:
    """Tokens before and after ``edits`` (start, end, new) are made one after another.

    ``leaves`` are the (chars, tokens) of the text's segments, as an earlier call
    returned them; without fitting ones the whole text is encoded first.
    """
    now = text or ""
    known = [tuple(leaf) for leaf in leaves or ()]

    def count(part: str) -> int:
        return len(encoder.encode(part)) // WIDTH

    fits = known and sum(chars for chars, _ in known) == len(now)
    tree = CountTree([known])._summed(0, None) if fits else CountTree.of(now, count)
    before = tree.total
    for start, end, new in edits:
        start = min(max(start, 0), len(now))
        now = tree.edit(now, start, min(max(end, start), len(now)), new or "", count)
    return {
        "tokens_before": before,
        "tokens_after": tree.total,
        "chars_after": len(now),
        "chars_encoded": tree.encoded,
        "text": now,
        "leaves": [{"chars": chars, "tokens": tokens} for chars, tokens in tree.levels[0]],
    }


def recount(
    docs: DataFrame,
    encoder: Callable[[], Encoder],
    text: str = "text",
    edits: str = "edits",
    output: str = "counts",
    leaves: str | None = None,
    keep: bool = False,
) -> DataFrame:
    """Add ``output``: struct(tokens_before, tokens_after, chars_after, chars_encoded).

    With ``keep`` it also has ``text``, as edited, and ``leaves``, the counts of
    the text's segments. Store both and name the column of leaves when the next
    edits come: then only what they touch is encoded.

    ``edits`` holds array(struct(start, end, new)), made one after another:
    each replaces that range of the text as it is then, in code points; ranges
    beyond the text are cut to it. ``chars_encoded`` is how much text the
    edits had to encode. A null text is empty; null edits are none. A column
    named ``output`` is replaced.
    """

    def make():
        own = encoder()

        def count(row: dict) -> dict:
            changes = [(e["start"] or 0, e["end"] or 0, e["new"]) for e in row["edits"] or [] if e]
            known = row["leaves"]
            return count_after_edits(own, row["text"], changes, known and [(x["chars"], x["tokens"]) for x in known])

        return count

    tree = "array<struct<chars: bigint, tokens: bigint>>"
    kept = f", text: string, leaves: {tree}" * keep
    returns = f"struct<tokens_before: bigint, tokens_after: bigint, chars_after: bigint, chars_encoded: bigint{kept}>"
    known = F.col(leaves) if leaves else F.lit(None).cast(tree)
    given = F.struct(F.col(text).alias("text"), F.col(edits).alias("edits"), known.alias("leaves"))
    return docs.withColumn(output, per_text(make, returns)(given))
