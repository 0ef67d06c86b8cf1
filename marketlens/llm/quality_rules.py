"""Quality rules for texts: a threshold table compiled into one projection.

Everything is built from Spark's own functions, so a text is judged inside the
scan's stage, without a shuffle and without Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r" \t\n\x0B\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = tuple(sorted(set("""
the of and to in a is that it was for on are as with be this have from by not or an at which you his her
der die das und ist von den mit zu ein eine im auf für nicht sich dem auch als des es
le la les de des du et est un une que qui dans pour par sur pas au avec ce il elle
el los las y que en por con una para del se lo al es su no como más o
il di che e non per sono della con i gli da si
o os as do da em um uma não com para se na no
het een van en dat niet op te zijn met voor
""".split())))


@dataclass(frozen=True)
class Rule:
    """A measure must lie between ``least`` and ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


# Natural prose in any of the languages above lies well within these.
RULES = (
    Rule("mean_word_chars", 2.0, 16.0),
    Rule("symbols_per_word", most=0.1),
    Rule("exclamations_per_word", most=0.3),
    Rule("stop_word_share", least=0.01),
    Rule("duplicate_line_share", most=0.5),
)


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    The sorted codes of the windows show which ones repeat. Their places are
    found by looking each window up among these; where they are many, by
    sorting windows with their places instead.
    """
    codes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    codes = F.slice(codes, 1, F.size(words) - 2)

    def repeats(c: Column) -> Column:
        return let(F.sort_array(c), lambda s: F.array_distinct(F.filter(s, lambda x, i: x == F.get(s, i + 1))))

    def looked_up(c: Column, twice: Column) -> Column:
        marked = F.transform(c, lambda x, i: F.when(F.array_contains(twice, x), i))
        return F.filter(marked, lambda i: i.isNotNull())

    def by_place(c: Column) -> Column:
        placed = F.sort_array(F.transform(c, lambda x, i: F.struct(x.alias("code"), i.alias("at"))))
        both = let(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (x["code"] == F.get(s, i - 1)["code"]) | (x["code"] == F.get(s, i + 1)["code"]),
            x["code"] == F.get(s, i - 1)["code"], x["code"] == F.get(s, i + 1)["code"], F.lit(False))))
        return F.transform(both, lambda x: x["at"])

    def covered(at: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i, i + 1, i + 2)))))

    counted = let(codes, lambda c: let(repeats(c), lambda twice: F.when(F.size(twice) == 0, 0).otherwise(
        covered(F.when(F.size(twice) <= 64, looked_up(c, twice)).otherwise(by_place(c))))))
    return F.when(F.size(words) < 4, 0).otherwise(counted).cast("long")


def measures(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_lines``, ``n_stop_words`` and ``n_exclamations`` of
    the whole text in one struct column ``measured``; a null text has none.

    Words lie between ASCII white space. A line counts as a duplicate if it
    has a word and equals an earlier line. Stop words count in lower case only.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.trim(x, F.lit(" \t\n\x0b\f\r")) != "")

    def count(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)).cast("long")

    found = let(F.struct(words.alias("words"), lines.alias("lines")), lambda x: F.struct(
        F.size(x["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(x["words"], "")).cast("long").alias("word_chars"),
        count(f"[{SYMBOLS}]").alias("n_symbols"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
        repeated_words(x["words"]).alias("n_repeat_words"),
        F.size(x["lines"]).cast("long").alias("n_lines"),
        F.size(F.filter(x["words"], lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        count("!").alias("n_exclamations")))
    return df.withColumn("measured", found)


def judged(df: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``measured`` (see ``measures``), ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or with more than half
    of its words in repeated three-word windows; a null or empty text fails.
    ``kept`` is true if it passes them and every rule of the table. Columns of
    ``df`` with these names are replaced.
    """
    m = {name: F.col("measured")[name] for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words",
        "n_exclamations")}
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    ratios = {
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "exclamations_per_word": m["n_exclamations"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "duplicate_line_share": m["n_dup_lines"] / lines,
    }
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    kept = ~failed
    for rule in rules:
        if rule.least is not None:
            kept &= ratios[rule.measure] >= rule.least
        if rule.most is not None:
            kept &= ratios[rule.measure] <= rule.most
    return measures(df, text).withColumns({"base_failed": failed, "kept": kept})
