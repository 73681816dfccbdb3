"""Quality rules: counts of one text, and lines that many documents of a host share.

Everything is a column expression.  The per-text counts work on arrays of words inside one row,
so no word is ever shuffled; only hashes of lines are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import SPACE, let, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_DOCUMENTS = 20
MIN_OWN = 0.05
MIN_REMAINING = 0.2


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once."""

    def positions(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("p")),
        )
        alike = let(
            F.sort_array(windows),
            lambda s: F.filter(
                s,
                lambda x, i: (x["h"] == F.get(s, i - 1)["h"]).eqNullSafe(True)
                | (x["h"] == F.get(s, i + 1)["h"]).eqNullSafe(True),
            ),
        )
        return F.sort_array(F.transform(alike, lambda x: x["p"]))

    # A window adds the words up to the next repeated window, three at most.
    covered = let(
        positions(words),
        lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.get(p, i + 1) - x)),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(covered)


def text_counts(text: Column) -> Column:
    """A struct of word, symbol and repetition counts; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(f"[^{SPACE}]")))
    return let(
        words_of(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.regexp_replace(text, "[#*$%&|<>]+", "")))
            .cast("long")
            .alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def line_hash(line: Column) -> Column:
    """Hash of the line's lower-case words."""
    return F.xxhash64(F.array_join(words_of(F.lower(line)), " "))


def line_hashes(text: Column) -> Column:
    """For each different line with a word: its hash and the number of its words."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.regexp_like(x, F.lit(f"[^{SPACE}]")))
    return F.array_distinct(
        F.transform(lines, lambda x: F.struct(line_hash(x).alias("line"), F.size(words_of(x)).cast("long").alias("n")))
    )


def on_lines(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``host``, where null is a host of its own, and ``line``; the columns of ``left`` come first."""
    named = right.withColumnsRenamed({"host": "_host", "line": "_line"})
    return left.join(named, F.col("host").eqNullSafe(F.col("_host")) & (F.col("line") == F.col("_line")), how).drop(
        "_host", "_line"
    )


def shared_lines(texts: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(key, shared)``: for texts that hold any, the hashes of lines that many documents of their host share.

    ``texts`` has ``key``, ``host`` and ``lines``, one row for each different text of a host.  Lines
    in fewer than ``min_documents`` texts are a text's own.  The longest of them stands for what the
    document says.  Where they make up less than ``MIN_OWN`` of the words, the text is a copy with a
    date or a number changed, or nothing but boilerplate; then its rarest line stands for it, which
    copies have in common.  A line is shared when ``min_documents`` texts that hold it say different
    things, so a group of copies counts once, however large it is.  Of texts with next to nothing of
    their own that say the same, one stays as it is, and all frequent lines of the others are shared.
    """
    lines = texts.select("key", "host", F.inline("lines"))
    frequent = stored(
        lines.groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_documents),
        "quality_rules",
    )
    own = F.col("texts").isNull()
    has_own = F.sum(F.when(own, F.col("n")).otherwise(0)) >= MIN_OWN * F.sum("n")
    says = F.when(
        has_own,
        F.min(F.when(own, F.struct((-F.col("n")).alias("order"), "line"))),
    ).otherwise(F.min(F.when(~own, F.struct(F.col("texts").alias("order"), "line"))))
    holders = stored(
        on_lines(lines, frequent, "left")
        .groupBy("key", "host")
        .agg(has_own.alias("has_own"), F.xxhash64(says).alias("content"), F.collect_list(F.when(~own, F.col("line"))).alias("common"))
        .where(F.size("common") > 0),
        "quality_rules",
    )
    common = holders.select("key", "host", "content", F.explode("common").alias("line"))
    shared = stored(
        common.groupBy("host", "line", "content")
        .agg(F.lit(1).alias("one"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("contents"))
        .where(F.col("contents") >= min_documents)
        .select("host", "line"),
        "quality_rules",
    )
    alike = holders.where("NOT has_own")
    stays = alike.groupBy("host", "content").agg(F.min("key").alias("key")).select("key")
    repeats = alike.join(stays, "key", "left_anti").select("key", F.explode("common").alias("line"))
    found = on_lines(common, shared, "inner").select("key", "line").unionAll(repeats)
    return stored(found.groupBy("key").agg(F.collect_list("line").alias("shared")), "quality_rules")


def without_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines whose hashes are given; null hashes leave it as it is."""
    rest = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(hashes, line_hash(line)))
    return F.when(hashes.isNull(), text).otherwise(F.array_join(rest, "\n"))


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    min_documents: int = MIN_DOCUMENTS,
    min_remaining: float = MIN_REMAINING,
) -> DataFrame:
    """One row per row of ``docs``: counts, ``base_failed``, ``n_boilerplate_words``, ``kept`` and the text.

    The text comes without the lines that its host shares; all counts are those of the whole text.
    A document fails the base rules with fewer than 50 words or when over half of its words lie in
    repeated three-word windows.  It is depleted, and not kept either, when less than
    ``min_remaining`` of its words stay after removal of the lines that its host repeats across
    ``min_documents`` or more different documents.  Null and empty texts fail.  A null host is a
    host of its own.  Null and repeated ids are rows like any other.
    """
    text, host = F.col(text_col), F.col(host_col).cast("string")
    # Rows with the same host and text share a key, and a verdict.
    key = F.unhex(F.md5(F.concat(F.xxhash64(host).cast("string"), F.lit(" "), F.coalesce(text, F.lit("")))))
    source = docs.select(F.col(id_col).alias("id"), text.alias("text"), key.alias("key"))
    texts = docs.select(key.alias("key"), host.alias("host"), line_hashes(text).alias("lines"))
    shared = shared_lines(stored(texts.dropDuplicates(["key"]), "quality_rules"), min_documents)
    joined = source.join(shared.withColumnRenamed("key", "_key"), F.col("key") == F.col("_key"), "left")
    counted = joined.select(
        "id", without_lines(F.col("text"), F.col("shared")).alias("rest"), text_counts(F.col("text")).alias("counts")
    ).select("id", "rest", "counts.*")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    boilerplate = F.col("n_words") - F.size(words_of(F.col("rest")))
    return counted.withColumn("n_boilerplate_words", boilerplate).select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "n_boilerplate_words",
        (~base_failed & (F.col("n_boilerplate_words") <= (1 - min_remaining) * F.col("n_words"))).alias("kept"),
        F.col("rest").alias(text_col),
    )
