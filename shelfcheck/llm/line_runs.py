"""Removes lines that an earlier document already holds.

Hashes of all lines seen so far lie in sorted runs, as in a log-structured
store. Each new batch of documents is merge-anti-joined with the runs: lines
not found there are new and become a run of their own, all others go. Runs of
one level are merged into one of the next when there are enough of them, so
that a batch never meets more than a few. Runs can be saved, so that documents
of the next day meet the lines of all days before. DataFrame operations only.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcheck.llm.storage import written
from shelfcheck.session import work_folder

MIN_CHARS = 10
BATCHES = 4
BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters outside ASCII that lower() would change as well.
_OTHER_UPPER = r"[[^\x00-\x7F]&&[\p{IsUppercase}\p{Lt}]]"


@dataclass(frozen=True)
class Run:
    path: str
    rows: DataFrame


@dataclass
class LineRuns:
    """Runs of (h1, h2, owner), by level; no line is in two of them.

    They are written under ``folder``, which has to last if they are saved;
    without one they go to the shared checkpoint folder.
    """

    folder: str | None = None
    merge_at: int = 2
    levels: list[list[Run]] = field(default_factory=list)

    @classmethod
    def load(cls, spark: SparkSession, path: str, folder: str | None = None, merge_at: int = 2) -> LineRuns:
        """The runs that ``save`` listed at ``path``; new ones go to ``folder``."""
        runs = cls(folder, merge_at)
        for level, run in sorted(spark.read.schema("level int, path string").parquet(path).collect()):
            runs.levels += [[] for _ in range(level + 1 - len(runs.levels))]
            runs.levels[level].append(Run(run, spark.read.parquet(run)))
        return runs

    def save(self, spark: SparkSession, path: str) -> None:
        """List the runs in a small new table at ``path``. No later batch changes them."""
        listed = [(k, run.path) for k, level in enumerate(self.levels) for run in level]
        spark.createDataFrame(listed, "level int, path string").coalesce(1).write.parquet(path)

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch; return those of its lines that another document owns.

        ``lines``: (owner, h1, h2, ...), where all owners are greater than
        those of earlier batches. A line's owner is the smallest that has it.
        """
        self._compact()
        new = lines.groupBy("h1", "h2").agg(F.min("owner").alias("owner"))
        for run in (run for level in self.levels for run in level):
            new = new.join(run.rows.hint("merge"), ["h1", "h2"], "left_anti")
        run = self._store(new)
        self.levels = self.levels or [[]]
        self.levels[0].append(run)
        return lines.join(run.rows.hint("merge"), ["h1", "h2", "owner"], "left_anti")

    def _compact(self) -> None:
        """Merge the runs of every level that has ``merge_at`` of them."""
        for k, level in enumerate(self.levels):
            if len(level) >= self.merge_at:
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(self._store(reduce(DataFrame.union, [run.rows for run in level])))
                self.levels[k] = []

    def _store(self, rows: DataFrame) -> Run:
        spark, rows = rows.sparkSession, rows.select("h1", "h2", "owner")
        path = f"{self.folder.rstrip('/')}/{uuid.uuid4().hex}" if self.folder else work_folder(spark, "line-run")
        rows.sortWithinPartitions("h1", "h2").write.parquet(path)
        return Run(path, spark.read.schema(rows.schema).parquet(path))


def line_key(line: Column) -> Column:
    """A line without blanks at its ends and with A-Z in lower case."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    # lower() is fast but also changes other letters, so lines with such letters take translate().
    return F.when(trimmed.rlike(_OTHER_UPPER), F.translate(trimmed, _UPPER, _LOWER)).otherwise(F.lower(trimmed))


def dedup_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = MIN_CHARS,
    batches: int = BATCHES,
    runs: LineRuns | None = None,
) -> DataFrame:
    """Drop every line that a document with a smaller id also holds.

    Lines are compared by ``line_key``; those with shorter keys than
    ``min_chars`` always stay, and so do all lines of a document that owns
    them, repeats included. Replaces ``text`` by the remaining lines and adds
    ``n_lines`` (before) and ``n_dropped``; columns of these names are
    replaced, all others stay. A null text counts as one empty line and
    becomes an empty text. Rows with equal ids are one document. Rows without
    an id keep all their lines and hide none. Ids are numbers.

    With ``runs`` of earlier calls, the documents of those calls count as
    earlier ones whatever their ids, and the lines of ``docs`` are added. No
    document may come in two calls: the second time it would lose its lines.
    """
    own = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    keyed = docs.select(F.col(doc_id).alias("owner"), F.xxhash64(text).alias("text_key"), own.alias("lines"))
    lines = (
        keyed.where("owner IS NOT NULL")
        .select("owner", "text_key", F.posexplode(F.transform("lines", line_key)).alias("at", "line"))
        .where(F.char_length("line") >= min_chars)
        # Two hashes: among billions of lines one of 64 bits would meet by chance.
        .select("owner", "text_key", "at", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )
    lines = written(lines, "lines")
    cuts = lines.agg(F.percentile_approx("owner", [k / batches for k in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    runs = LineRuns() if runs is None else runs
    dropped = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        after = F.lit(True) if low is None else F.col("owner") > low
        until = F.lit(True) if high is None else F.col("owner") <= high
        dropped.append(runs.add(lines.where(after & until)))
    gone = (
        reduce(DataFrame.unionByName, dropped)
        .groupBy("owner", "text_key")
        .agg(F.collect_set("at").alias("gone"))
    )
    # The lines are a column of their own, so that they are split once and not for each line.
    # The other columns travel as one, whatever their names.
    others = F.struct(F.lit(0), *(c for c in docs.columns if c != text)).alias("others")
    rows = docs.select(F.col(doc_id).alias("owner"), F.xxhash64(text).alias("text_key"), own.alias("lines"), others)
    joined = rows.join(gone, ["owner", "text_key"], "left")
    places = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(places, F.col("gone")), lambda at: F.get("lines", at))
    new = {
        text: F.array_join(F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept), "\n"),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long"),
    }
    return joined.select(
        *(new[c].alias(c) if c in new else F.col("others")[c].alias(c) for c in dict.fromkeys([*docs.columns, *new]))
    )
