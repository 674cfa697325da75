"""Load the catalogue tables and ignore sources with declared schemas.

Each table lives at ``<base>/<name>.parquet`` (a file or a folder of part
files). A source may also be given as an explicit path. Tables are read with
their declared schema; ``strict`` compares it with the schema stored in the
files first and fails on any type difference, so a changed export never
silently alters a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcheck import schemas
from shelfcheck.sources.ignore_log import read_log


class SchemaMismatch(ValueError):
    """A source's stored column types differ from the declared schema."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _check_types(stored: StructType, declared: StructType, path: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in stored_types:
            raise SchemaMismatch(f"{path}: column {field.name!r} is missing")
        if stored_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name!r} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def _is_missing(error: AnalysisException) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    strict: bool = True,
    missing_ok: bool = False,
) -> DataFrame:
    """Read one Parquet source with ``schema``.

    With ``missing_ok`` an absent path yields an empty DataFrame, which is how
    an ignore source that was never written behaves.
    """
    try:
        if strict:
            _check_types(spark.read.parquet(path).schema, schema, path)
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if missing_ok and _is_missing(error):
            return spark.createDataFrame([], schema)
        raise


@dataclass(frozen=True)
class Catalog:
    """The seven catalogue tables an audit reads."""

    item_copy: DataFrame
    call_number: DataFrame
    record_entry: DataFrame
    record_attr_flat: DataFrame
    copy_location: DataFrame
    usr: DataFrame
    org_unit: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.item_copy.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.CATALOG_TABLES}

    def replace(self, **tables: DataFrame) -> "Catalog":
        values = self.tables()
        values.update(tables)
        return Catalog(**values)


@dataclass(frozen=True)
class IgnoreSources:
    """The typed ignore log and the legacy ignore files."""

    ignore_list: DataFrame
    ignore_files: DataFrame


def load_catalog(
    spark: SparkSession,
    base: str | None = None,
    *,
    paths: dict[str, str] | None = None,
    strict: bool = False,
) -> Catalog:
    """Read the catalogue from ``base`` or from explicit per-table ``paths``.

    Tables are always read with their declared schema, so the Parquet reader
    rejects incompatible column types. ``strict`` also compares the stored
    schema first and fails on any difference, at the cost of reading footers.
    """
    paths = paths or {}
    frames = {}
    for name, schema in schemas.CATALOG_TABLES.items():
        path = paths.get(name) or table_path(_require(base, name), name)
        frames[name] = read_table(spark, path, schema, strict=strict)
    return Catalog(**frames)


def load_ignore_sources(
    spark: SparkSession,
    base: str | None = None,
    *,
    paths: dict[str, str] | None = None,
    strict: bool = False,
    log: str | None = None,
) -> IgnoreSources:
    """Read the ignore list and legacy files; a missing source counts as empty.

    ``log`` names an ignore log (``sources.ignore_log``) whose rows are added.
    """
    paths = paths or {}
    frames = {}
    for name, schema in schemas.IGNORE_TABLES.items():
        path = paths.get(name) or table_path(_require(base, name), name)
        frames[name] = read_table(spark, path, schema, strict=strict, missing_ok=True)
    if log:
        frames["ignore_list"] = frames["ignore_list"].unionByName(read_log(spark, log))
    return IgnoreSources(**frames)


def load_submissions(spark: SparkSession, path: str, *, strict: bool = False) -> DataFrame:
    """Read raw reviewer form posts; a missing source counts as empty."""
    return read_table(spark, path, schemas.IGNORE_SUBMISSIONS, strict=strict, missing_ok=True)


def _require(base: str | None, name: str) -> str:
    if base is None:
        raise ValueError(f"no base folder and no explicit path for {name}")
    return base


def register_tables(frames: dict[str, DataFrame], prefix: str = "") -> None:
    """Register sources as temporary views so Spark SQL rules can name them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(f"{prefix}{name}")
