"""What review comments say."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"\p{L}[\p{L}\p{M}]*"


def low_review_words(reviews: DataFrame, low_score: int = 2) -> DataFrame:
    """Per word: the distinct reviews holding it, how many of them score at
    most ``low_score``, and that share relative to the share over all reviews
    with words (NULL if none scores so low)."""
    words = F.array_distinct(F.transform(
        F.regexp_extract_all("review_comment_message", F.lit(WORD), F.lit(0)), F.lower))
    scored = (reviews.where("review_score is not null and review_comment_message is not null").distinct()
              .select((F.col("review_score") <= low_score).alias("low"), words.alias("words"))
              .where(F.size("words") > 0))
    overall = scored.agg((F.count_if("low") / F.nullif(F.count(F.lit(1)), F.lit(0))).alias("share"))
    found = scored.select("low", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("low").alias("low_reviews"))
    return found.crossJoin(overall).select(
        "word", "reviews", "low_reviews",
        F.try_divide(F.col("low_reviews") / F.col("reviews"), F.col("share")).alias("lift"))
