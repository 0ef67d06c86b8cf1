"""Loading the raw tables with their declared schemas.

Tables are read from Parquet (the default) or from headed CSV files. Each
table is checked against its declared schema: a missing table or a missing
required column stops the job with an error before any data is read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.schemas import SCHEMAS, TABLES


class SourceError(ValueError):
    """A raw table is missing or lacks a required column."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    ext = {"parquet": ".parquet", "csv": ".csv", "quoted_csv": ".csv"}[fmt]
    return f"{data_dir.rstrip('/')}/{name}{ext}"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and project it.

    Required columns are selected by name, in declared order, and cast to the
    declared type where the stored type differs; extra columns are dropped.
    """
    schema = SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SourceError(f"table {name!r} lacks required column(s) {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if present[f.name] != f.dataType:
            c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


# Tables whose text fields can hold line breaks; only these are read with
# multi-line CSV parsing, which cannot split a file between tasks.
FREE_TEXT_TABLES = ("order_reviews",)


def load_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               path: str | None = None) -> DataFrame:
    """Read one raw table from ``data_dir`` (or an explicit ``path``) and
    conform it to its schema. Files are listed anew on every call."""
    if name not in SCHEMAS:
        raise SourceError(f"unknown table {name!r}")
    return _read_table(spark, name, fmt, path or table_path(data_dir, name, fmt))


def _read_table(spark: SparkSession, name: str, fmt: str, path: str) -> DataFrame:
    try:
        if fmt == "csv":
            from marketlens.sources.csv_io import scan_csv

            df = scan_csv(spark, path, SCHEMAS[name], multiline=name in FREE_TEXT_TABLES)
        elif fmt == "quoted_csv":
            from marketlens.sources.csv_io import scan_quoted_csv

            df = scan_quoted_csv(spark, path, SCHEMAS[name], multiline=name in FREE_TEXT_TABLES)
        else:
            df = spark.read.parquet(path)
    except Exception as exc:  # the reader reports a missing path as AnalysisException
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise SourceError(f"table {name!r} not found at {path}") from exc
        raise
    return conform(df, name)


@dataclass(frozen=True)
class Sources:
    """The seven raw tables of one data folder."""

    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    buyers: DataFrame
    products: DataFrame
    category_translation: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_sources(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                 paths: dict[str, str] | None = None) -> Sources:
    """Load and check all seven tables; any failure stops the job.

    ``paths`` may name the file or folder of any table explicitly (for
    exports whose file names differ from the table names). The tables' files
    are listed and their schemas read side by side.
    """
    paths = paths or {}
    with ThreadPoolExecutor(len(TABLES)) as pool:
        tables = pool.map(lambda name: load_table(spark, data_dir, name, fmt, paths.get(name)), TABLES)
        return Sources(**dict(zip(TABLES, tables)))


def source_row_counts(sources: Sources) -> DataFrame:
    """Row count of each raw table, repeats and NULL-holding rows included.

    One small aggregate per table, combined with ``unionByName``; every count
    is a partial count per task merged in one final step.
    """
    parts = [
        sources.table(name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), F.col("rows"))
        for name in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
