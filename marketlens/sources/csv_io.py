"""Headed CSV input and output.

Reading follows the conventions of common dataframe tools: every field is read
as text, the usual missing-value tokens become NULL, and values are then cast
to the declared type. Fields may hold commas, doubled quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as missing values (the pandas read_csv defaults).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000null-never\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType,
             multiline: bool = True) -> DataFrame:
    """Read a headed CSV file as text, null the missing tokens, then cast.

    Columns are bound by header name, not by position; a column of the schema
    that the file lacks is left out, for the caller to notice. ``multiline`` allows
    quoted line breaks; such files are read whole per file, so disable it for
    large tables without free text.
    """
    opts = dict(CSV_OPTIONS, multiLine=str(multiline).lower())
    raw = spark.read.options(**opts).csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            continue
        text = F.col(f"`{f.name}`")
        value = F.when(~text.isin(*NA_TOKENS), text)
        if not isinstance(f.dataType, T.StringType):
            value = value.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    extra = [F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*cols, *extra)


def scan_quoted_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read a headed CSV file in which only an unquoted empty field is missing:
    quoted empty text and words such as NA stay text. Columns are bound by name
    and cast; one that the file lacks is left out, for the caller to notice.
    Without ``multiline``, a large file is read by many tasks."""
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    text = read_written_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in header]), multiline)
    return text.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name)
                         for f in schema.fields if f.name in header))


def _csv_writer(df: DataFrame):
    return (df.write.mode("overwrite")
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            .option("escapeQuotes", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("dateFormat", "yyyy-MM-dd")
            .option("emptyValue", '""'))


def write_fact_csv(fact: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the fact table as headed CSV part files, in parallel."""
    _csv_writer(fact).csv(path)


def write_report_csv(report: DataFrame, path: str, order_by: list | None = None) -> None:
    """Overwrite ``path`` with a small report as one headed CSV file in row order.

    Reports are bounded by their grouping keys (categories, months, metrics),
    so a single writer task is appropriate.
    """
    one = report.coalesce(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    _csv_writer(one).csv(path)


# Marks a quoted empty field while reading, so that it can be told apart from
# an unquoted empty field (NULL); it is turned back into the empty string.
_QUOTED_EMPTY = "\u0000quoted-empty\u0000"


def read_written_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Read CSV written by ``write_fact_csv`` / ``write_report_csv`` back with
    its schema: an unquoted empty field is NULL, a quoted empty field is the
    empty string, and quoted fields may span lines."""
    raw = (spark.read.schema(schema)
           .option("header", "true").option("quote", '"').option("escape", '"')
           .option("multiLine", str(multiline).lower()).option("emptyValue", _QUOTED_EMPTY)
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
           .option("mode", "FAILFAST")
           .csv(path))
    cols = [F.when(F.col(f.name) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f.name))
            .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in schema.fields]
    return raw.select(*cols)
