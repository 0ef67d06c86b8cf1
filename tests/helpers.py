"""Small hand-built tables for boundary tests (made-up rows, not real data)."""

from marketlens.sources.schemas import SCHEMAS, TABLES
from marketlens.sources.tables import Sources


def table(spark, name, rows=()):
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def sources(spark, **rows):
    return Sources(**{t: table(spark, t, rows.get(t, ())) for t in TABLES})


def translation():
    return [("beleza_saude", "health_beauty"), ("perfumaria", "perfumery"),
            ("cama_mesa", "bed_table")]
