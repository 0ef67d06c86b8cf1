"""Grouping spelling variants of words.

Two words differ by one letter if they share a beginning and an end with at
most one letter between. The beginnings are nodes of a trie over the words, the
ends nodes of a trie over the reversed words. With both tries' nodes numbered,
a word is a list of number pairs: one for each place where a letter could be
put in, and one for each letter that could be skipped. Words that meet in a
pair are near each other, so one shuffle on pairs finds exactly the near words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import slices
from marketlens.llm.shipping import ship_package
from marketlens.session import checkpointed, fresh_folder

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLICE_BYTES = 1 << 20
# Bits for a letter of Latin-1, and for any other; a node's number has 63.
LATIN_BITS, WIDE_BITS = 9, 21


def lower_ascii(word: Column) -> Column:
    """``word`` with only A-Z lower-cased."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, CAPITALS, SMALL))


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word): every longest run of letters of every whole text, in lower
    case. A null or empty text has none."""
    runs = docs.select(key, F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", lower_ascii(F.col("word")))


def trie_nodes(words: DataFrame, word: str, bits: int) -> DataFrame:
    """(id, nodes): the numbers of the trie nodes on the way to each word, the
    root first.

    Words are taken in order, so a word only adds the nodes below the part that
    it shares with the one before. Those that begin with the same letters lie
    in one task. As far down as letters of so many ``bits`` fit into a number,
    the letters themselves are the number.
    """
    spelt = 63 // bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, path, before = TaskContext.get().partitionId() << 40, [0], ""
        for batch in batches:
            for part in slices(batch, "word", SLICE_BYTES):
                nodes, ends = [], [0]
                for own in part.column(1).to_pylist():
                    shared = 0
                    for a, b in zip(before, own):
                        if a != b:
                            break
                        shared += 1
                    del path[shared + 1:]
                    for depth in range(shared + 1, min(spelt, len(own)) + 1):
                        path.append(-sum(ord(c) + 1 << bits * i for i, c in enumerate(own[:depth])))
                    more = len(own) + 1 - len(path)
                    path += range(last + 1, last + more + 1)
                    last, before = last + more, own
                    nodes += path
                    ends.append(len(nodes))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(nodes, pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], names=["id", "nodes"])

    ship_package(words.sparkSession)
    ordered = (words.select("id", F.col(word).alias("word")).repartition(F.substring("word", 1, spelt))
               .sortWithinPartitions("word"))
    return ordered.mapInArrow(run, "id long, nodes array<long>")


def node_pairs(words: DataFrame) -> DataFrame:
    """(head, tail, id, n, role) of every place of every word.

    Role 0 stands for the whole word, cut in two; in the others a letter is
    skipped. A letter that equals the one before it has role 1, others role 2:
    of a run of equal letters only the first can be told from none.
    """
    bits = LATIN_BITS if words.where(F.col("word").rlike(r"[^\x00-\xFF]")).isEmpty() else WIDE_BITS
    heads = trie_nodes(words, "word", bits).withColumnRenamed("nodes", "heads")
    both = heads.join(trie_nodes(words.withColumn("turned", F.reverse("word")), "turned", bits), "id").join(words, "id")
    letters, tails = F.split("word", ""), F.reverse("nodes")
    size = F.length("word")
    role = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.when(
        (i > 0) & (F.get(letters, i) == F.get(letters, i - 1)), 1).otherwise(2))
    whole = F.arrays_zip(F.col("heads").alias("head"), tails.alias("tail"), F.array_repeat(F.lit(0), size + 1).alias("role"))
    skipped = F.arrays_zip(F.slice("heads", F.lit(1), size).alias("head"), F.slice(tails, F.lit(2), size).alias("tail"),
                           role.alias("role"))
    return both.select("id", "n", F.inline(F.concat(whole, skipped)))


def near_words(pairs: DataFrame) -> DataFrame:
    """(id, n_near, best): the number of near words of each word that has any,
    and the most frequent of them as (n, -id).

    The words of a pair differ in one letter, so there are at most as many as
    the alphabet has letters, and one more.
    """
    pair = Window.partitionBy("head", "tail")
    met = (pairs.withColumn("met", F.count("*").over(pair)).where("met > 1")
           .groupBy("head", "tail").agg(F.collect_list(F.struct("n", (-F.col("id")).alias("id"), "role")).alias("words")))
    near = F.filter("words", lambda x: (x["id"] != F.col("own.id")) & F.when(
        F.col("own.role") == 0, x["role"] == 2).when(x["role"] == 0, F.col("own.role") == 2).otherwise(F.lit(True)))
    found = met.select("words", F.explode("words").alias("own")).select((-F.col("own.id")).alias("id"), near.alias("near"))
    return (found.where(F.size("near") > 0)
            .groupBy("id").agg(F.sum(F.size("near")).cast("long").alias("n_near"),
                               F.max(F.struct(F.array_max("near")["n"].alias("n"), F.array_max("near")["id"].alias("id")))
                               .alias("best")))


def last_forms(forms: DataFrame) -> DataFrame:
    """(id, root): where following the forms from each word ends.

    Every step covers twice the distance of the one before, and each form is
    several times as frequent as its word, so a few steps do.
    """
    links = checkpointed(forms.select("id", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(links.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")))
        links = joined.select("id", "root")
        if joined.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every distinct word with at least
    ``min_length`` code points and ``min_count`` rows.

    ``form`` is the most frequent of the words that differ by one inserted,
    deleted or replaced code point (the first in code-point order of equals), if
    it is at least ``ratio`` times as frequent; ``root`` is where the forms lead
    in the end, the word itself without any. Null words are left out, and an
    empty table gives no rows. ``ratio`` must be above 1.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    spark, folder = words.sparkSession, fresh_folder(words.sparkSession, "spelling_variants")
    counted = (words.select(F.col(word).alias("word")).where(F.length("word") >= max(min_length, 1))
               .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    # Ids follow the words' order, which decides between equally frequent ones.
    (counted.repartitionByRange("word").sortWithinPartitions("word")
     .select(F.monotonically_increasing_id().alias("id"), "word", "n").write.parquet(f"{folder}/words"))
    listed = spark.read.parquet(f"{folder}/words")
    near_words(node_pairs(listed)).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")

    chosen = F.col("best.n") >= ratio * F.col("n")
    found = listed.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, -F.col("best.id")).alias("form"), F.when(chosen, F.col("best.n")).alias("form_n"))
    roots = last_forms(found.where("form is not null"))
    name = lambda column: listed.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word"))
    return (found.join(roots, "id", "left").join(name("form"), "form", "left").join(name("root"), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near",
                    "form_n"))
