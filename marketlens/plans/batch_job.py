"""The batch job: raw tables in, cleaned sales table and three reports out.

Lineage is cut by writing Parquet stages to a fresh folder under the session's
shared checkpoint folder: after the joins (the log reads them), after
de-duplication (the two global statistics and the trim read it) and after the
features (every output reads it). A lost executor then recomputes from a stored stage, not from the raw
joins. Every output is written with overwrite, so a rerun after a stop
replaces partial output; the stage folder is private to the run and is
removed when the run ends.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG, CleaningConfig
from marketlens.operators import features, quality, reports
from marketlens.plans.sales import SalesPlan
from marketlens.session import fresh_folder
from marketlens.sources import fs
from marketlens.sources.csv_io import read_written_csv, write_fact_csv, write_report_csv

log = logging.getLogger(__name__)

OUTPUTS = ("sales_fact", "category_summary", "monthly_trend", "summary_statistics")


@dataclass(frozen=True)
class JobResult:
    """Row counts of the written outputs and the sales table (both read back
    from the files), and the rows of the two audit tables, which are small and
    bounded."""

    outputs: DataFrame
    sales: DataFrame
    quality_report: list
    cleaning_log: list


def _stage(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def written_row_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Data rows of each written output, counted from the files themselves."""
    parts = [spark.read.option("header", "true").option("multiLine", "true")
             .option("escape", '"').csv(f"{output_dir.rstrip('/')}/{name}")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("output"), "rows") for name in OUTPUTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_sales_cleaning_job(spark: SparkSession, data_dir: str, output_dir: str,
                           config: CleaningConfig = DEFAULT_CONFIG,
                           fmt: str = "parquet", paths: dict[str, str] | None = None) -> JobResult:
    """Run the whole job and write ``sales_fact`` (CSV part files) and the
    three reports (one headed CSV file each, in row order) under ``output_dir``.
    ``paths`` names the files of tables whose names differ from the tables'.
    """
    stage_dir = fresh_folder(spark, "sales_cleaning_job")
    plan = SalesPlan.load(spark, data_dir, config, fmt, paths, stage_dir)
    try:
        stages = plan.counted_stages
        fact = _stage(features.add_features(stages.cleaned, config), f"{stage_dir}/fact")

        out = output_dir.rstrip("/")
        write_fact_csv(fact, f"{out}/sales_fact")
        write_report_csv(reports.category_summary(fact), f"{out}/category_summary",
                         [F.desc("total_revenue"), F.asc("category")])
        write_report_csv(reports.monthly_trend(fact), f"{out}/monthly_trend", ["year", "month"])
        write_report_csv(reports.summary_statistics(fact, plan.chosen_items, config.price_bands),
                         f"{out}/summary_statistics",
                         [F.array_position(F.lit(list(reports.SUMMARY_METRICS)), F.col("Metric"))])

        quality_rows = quality.quality_report(fact).collect()
        log_rows = quality.cleaning_log(stages, config).collect()
        for row in quality_rows:
            log.info("quality %s = %s", row["check"], row["value"])
        for row in log_rows:
            log.info("cleaning step %s %s rows=%s value=%s", row["step_no"], row["step"],
                     row["rows"], row["value"])
        return JobResult(written_row_counts(spark, out),
                         read_written_csv(spark, f"{out}/sales_fact", fact.schema),
                         quality_rows, log_rows)
    finally:
        fs.remove_tree(spark, stage_dir)
