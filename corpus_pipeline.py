"""From raw documents to packed training sequences, stage by stage.

Each stage gets the documents that its predecessor kept and returns those that
it keeps, with the columns of ``documents``; the last returns the packed pieces.
Stages are stored as Parquet in between, so a lost executor costs at most the
stage it was working on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.packing import pack_documents
from marketlens.llm.pseudonyms import pseudonymize
from marketlens.llm.quality_rules import judged
from marketlens.llm.queries import pseudonym_key, read
from marketlens.llm.simhash import near_duplicates
from marketlens.session import fresh_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judged(docs).where("kept").select(*docs.columns)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the least id, of each group of near duplicates.

    Ids need not be unique or filled: rows are told apart by a number of their
    own. A row without an id is kept if no other of its group has one; of rows
    with equal ids, or none, the first stays.
    """
    path = fresh_folder(spark, "numbered_documents")
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates(rows, "row_number").select("row_number", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number"))
    kept = (rows.select("doc_id", "row_number").join(groups, "row_number")
            .groupBy("component_id").agg(first["row_number"].alias("row_number")))
    return rows.join(kept, "row_number", "left_semi").select(*docs.columns)


def privacy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced; ``n_chars`` follows the text."""
    return pseudonymize(docs, pseudonym_key(spark)).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack_documents(docs)


STAGES = [("quality rules", quality), ("near duplicates", deduplicate), ("personal data", privacy),
          ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one gives."""
    docs, folder = read(spark, sf_dir, "documents"), fresh_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
