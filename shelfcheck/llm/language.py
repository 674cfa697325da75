"""Language identification of mixed-language text.

Letters are grouped into words. A word's script narrows the candidate
languages, learned letter trigrams score it for each of them, and a Viterbi
path with a switching penalty labels the words, so that a passage in another
language becomes a span of its own while a single odd word does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.columns import per_text

UNDETERMINED = "und"
#: Log-probability that a change of language costs.
SWITCH_PENALTY = 12.0
#: What a word costs in a language that isn't written in its script.
WRONG_SCRIPT = 25.0
TRIGRAM_BITS = 17
#: Characters scored at a time, which bounds the memory of a task.
PIECE = 1 << 20

#: First code point of each script's blocks and the script's name.
SCRIPT_STARTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "other"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"),
    (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"),
    (0xFB07, "other"),
)
SCRIPTS = tuple(dict.fromkeys(name for _, name in SCRIPT_STARTS))

RESULT = "lang: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """``trigrams``: log-probability by hashed trigram and language.
    ``scripts``: which languages are written in which script."""

    languages: tuple[str, ...]
    trigrams: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case form if it is a letter, else 0; and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            lower[code] = ord(low) if len(low) == 1 else code
    starts = np.array([s for s, _ in SCRIPT_STARTS])
    names = np.array([SCRIPTS.index(n) for _, n in SCRIPT_STARTS], np.uint8)
    return lower, names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and scripts of the words in ``text``; the hashed trigrams
    of all words, and where each word's first one is."""
    lower, scripts = _letters()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.zeros(len(codes) + 3, np.uint32)
    low[2:-1] = lower[codes]
    letter = low != 0
    # A trigram ends at each letter and at the gap behind a word.
    at = np.flatnonzero(letter[2:] | letter[1:-1]) + 2
    one, two = low[at - 1], np.where(letter[at - 1], low[at - 2], 0).astype(np.uint32)
    mixed = low[at] * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA6B) + two * np.uint32(0xC2B2AE35)
    mixed ^= mixed >> np.uint32(15)
    hashed = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - TRIGRAM_BITS)
    first = np.flatnonzero(letter[at] & ~letter[at - 1])
    starts = at[first] - 2
    ends = at[~letter[at]] - 2
    return starts, ends, scripts[codes[starts]], hashed, first


def _pieces(text: str) -> Iterator[tuple[int, str]]:
    """``text`` cut at blanks into pieces of bounded length, with their offsets."""
    start = 0
    while len(text) - start > PIECE:
        end = text.rfind(" ", start + 1, start + PIECE)
        end = end if end > 0 else start + PIECE
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1500) -> LanguageModel:
    """Learn trigram and script frequencies from a bounded sample.

    ``labelled``: rows with a text and its language; rows where either is
    null are left out. About ``per_language`` rows of each language are used,
    chosen by a hash of the whole row. What reaches the Spark driver is at
    most one count per language and trigram slot.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    languages = tuple(sorted(counts))
    slots = (1 << TRIGRAM_BITS) + len(SCRIPTS)
    totals = np.zeros((slots, len(languages)))
    if languages:
        share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
        # A hash modulo a prime, as a fraction, stands for a random number that is the same on every run.
        sample = rows.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_003)) < share[F.col(lang)] * 1_000_003)
        found = (
            sample.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .mapInArrow(_count_slots, "lang string, slot int, n long")
            .groupBy("lang", "slot")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        index = {k: i for i, k in enumerate(languages)}
        of = np.array([index[k] for k in found["lang"].to_pylist()], np.int64)
        totals[found["slot"].to_numpy(), of] = found["n"].to_numpy()
    trigrams, scripts = totals[: 1 << TRIGRAM_BITS] + 0.1, totals[1 << TRIGRAM_BITS :]
    return LanguageModel(
        languages,
        np.log(trigrams / trigrams.sum(axis=0)).astype(np.float32),
        scripts > 0.01 * scripts.sum(axis=0),
    )


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    slots = (1 << TRIGRAM_BITS) + len(SCRIPTS)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            total = totals.setdefault(lang, np.zeros(slots, np.int64))
            for _, piece in _pieces(text):
                _, _, scripts, hashed, _ = _words(piece)
                total += np.bincount(hashed, minlength=slots)
                total[1 << TRIGRAM_BITS :] += np.bincount(scripts, minlength=len(SCRIPTS))
    for lang, total in totals.items():
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(slot), pa.string()), pa.array(slot, pa.int32()), pa.array(total[slot], pa.int64())],
            ["lang", "slot", "n"],
        )


def _best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path, by its index."""
    best = int(scores.sum(axis=0).argmax())
    # Leaving the overall best language for a while gains at most the largest
    # sum of these over neighbouring words; below the penalty, staying is best.
    gain = np.delete(scores, best, axis=1).max(axis=1, initial=-np.inf) - scores[:, best]
    run = np.concatenate(([0.0], np.cumsum(gain, dtype=np.float64)))
    if (run - np.minimum.accumulate(run)).max() <= penalty:
        return np.full(len(scores), best)
    total = scores[0].tolist()
    came = np.empty(scores.shape, np.int16)
    came[0] = range(len(total))
    for t, row in enumerate(scores[1:].tolist(), 1):
        top = max(total)
        from_top, floor = total.index(top), top - penalty
        for k, x in enumerate(total):
            came[t, k] = k if x >= floor else from_top
            total[k] = max(x, floor) + row[k]
    path = np.empty(len(scores), np.int64)
    at = total.index(max(total))
    for t in range(len(scores) - 1, -1, -1):
        path[t] = at
        at = came[t, at]
    return path


def _scored(model: LanguageModel, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and scores by language of the words in ``text``."""
    parts = []
    usable = model.scripts | ~model.scripts.any(axis=1, keepdims=True)
    for offset, piece in _pieces(text):
        starts, ends, scripts, hashed, first = _words(piece)
        if len(starts):
            scores = np.add.reduceat(model.trigrams[hashed], first, axis=0)
            scores -= np.where(usable[scripts], 0, np.float32(WRONG_SCRIPT))
            parts.append((starts + offset, ends + offset, scores))
    if not parts:
        return np.empty(0, int), np.empty(0, int), np.empty((0, len(model.languages)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def identify_text(model: LanguageModel, text: str | None, penalty: float = SWITCH_PENALTY) -> dict:
    """Language, its share of the letters, and the labelled spans of one text."""
    starts, ends, scores = _scored(model, text or "")
    if not len(starts) or not model.languages:
        return {"lang": UNDETERMINED, "score": 0.0, "spans": []}
    path = _best_path(scores, penalty)
    letters = np.bincount(path, ends - starts, len(model.languages))
    cut = np.flatnonzero(np.diff(path)) + 1
    first, last = np.concatenate(([0], cut)), np.concatenate((cut, [len(path)])) - 1
    top = int(letters.argmax())
    return {
        "lang": model.languages[top],
        "score": float(letters[top] / letters.sum()),
        "spans": [
            {"start": int(starts[a]), "end": int(ends[b]), "lang": model.languages[path[a]]}
            for a, b in zip(first, last, strict=True)
        ],
    }


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", output: str = "language") -> DataFrame:
    """Add ``output``: struct(lang, score, spans) for each row's whole text.

    ``lang`` is the language that most letters are in, ``score`` its share of
    them (0 to 1), and ``spans`` the passages by language, in code points. A
    text that is null or has no letter gets ``und``, 0 and no spans. A column
    already named ``output`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    function = per_text(lambda: partial(identify_text, shared.value), f"struct<{RESULT}>")
    return docs.withColumn(output, function(F.col(text)))
