"""Quality rules for documents: text statistics, and lines that too many
documents of one host share.

Everything runs on Spark's own column functions.  A host's repeated lines
(menus, notices, licence blocks) are found by hashing normalised lines and
counting the distinct texts that hold them; the lines are removed, and a
document that consists of little else is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import join_side, written
from dockyard.sources.tables import read_table_files
from dockyard.store import new_dir

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n", -1), lambda line: _without(line, WHITE) != "")


def _line_code(line: Column) -> Column:
    """Equal for lines that differ in case, digits or outer white space only."""
    return F.xxhash64(F.translate(F.lower(F.btrim(line, F.lit(WHITE))), "123456789", "000000000"))


def _word_count(text: Column) -> Column:
    return F.size(F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words (words inside three-word windows that occur twice or more
    in the text).  Null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    at = lambda array, i: F.get(F.col(array), i)
    out = docs.withColumns({
        "word_chars": F.length(_without(text, WHITE)).cast("long"),
        "n_symbols": (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_dup_lines": F.size(_lines(text)).cast("long") - F.size(F.array_distinct(_lines(text))),
        "_words": F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != ""),
    }).withColumn("n_words", F.size("_words").cast("long"))
    # windows sorted by hash stand beside their repeats
    out = out.withColumn("_windows", F.when(F.col("n_words") >= 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 3),
        lambda i: F.struct(F.xxhash64(at("_words", i), at("_words", i + 1), at("_words", i + 2)).alias("code"), i.alias("at"))))))
    repeated = F.filter("_windows", lambda x, i: (at("_windows", i + 1)["code"] == x["code"]) | (
        (i > 0) & (at("_windows", F.greatest(i - 1, F.lit(0)))["code"] == x["code"])))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda sofar, at_word: F.struct((sofar["n"] + F.least(F.lit(3), at_word + 3 - sofar["end"])).alias("n"), (at_word + 3).alias("end")),
        lambda sofar: sofar["n"])
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_words", "_windows")


def apply_line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                     min_words: int = 50, repeat_percent: int = 50, host_percent: int = 10, host_texts: int = 20,
                     removed_percent: int = 80, long_line: int = 20, few_texts: int = 5) -> DataFrame:
    """Per row: id, the text measures, base_failed, removed_words,
    removed_lines (codes of the lines to remove), kept, and host and text_code,
    which tell apart rows of equal or missing id.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``repeat_percent`` of the words repeat in three-word windows.  A line is
    removed if more than ``host_texts`` distinct texts of its host and more than
    ``host_percent`` of them hold it; exact copies of a document count once.
    For a line of ``long_line`` characters or more, one of the two is enough (the
    share from more than ``few_texts`` texts on), but only texts that consist
    mostly of lines of their own count then: near copies of one document share
    their lines without these being notices of the host.  A document is rejected
    if base_failed, or if more than ``removed_percent`` of its words are in
    removed lines.  Null text is empty; a null host is a host of its own.
    Repeated rows get the same verdict."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = new_dir(docs.sparkSession, "line-rules")
    (text_measures(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), text.alias("text")), "text")
     .withColumns({"row": F.monotonically_increasing_id(), "text_code": F.xxhash64("text"),
                   "lines": F.transform(_lines(F.col("text")), lambda x: F.struct(_line_code(x).alias("line"), _word_count(x).alias("words"),
                                                                               (F.length(F.btrim(x, F.lit(WHITE))) >= long_line).alias("long")))})
     .drop("text").write.option("compression", "zstd").parquet(path))
    measured = docs.sparkSession.read.parquet(path)

    lines = measured.select("row", "host", "text_code", "n_words", F.inline("lines"))
    many, share = F.col("texts") > host_texts, 100 * F.col("texts") > host_percent * F.col("all_texts")
    enough = many | (share & (F.col("texts") > few_texts))
    sizes = measured.groupBy("host", "text_code").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("one").alias("all_texts"))
    held = (lines.groupBy("host", "line", "text_code").agg(F.max("long").alias("long"))
            .groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"), F.max("long").alias("long")).where(F.col("texts") > min(few_texts, host_texts))
            .join(sizes, "host").where((many & share) | (F.col("long") & enough)).select("host", "line", "all_texts", (many & share).alias("common")))
    repeated = written(lines.join(held, ["host", "line"]), "repeated-lines")
    own = repeated.groupBy("row").agg(F.sum("words").alias("shared"), F.first("n_words").alias("all")).where("2 * shared < all").select("row")
    spread = (repeated.where("not common").join(own, "row").groupBy("host", "line", "text_code").agg(F.first("all_texts").alias("all_texts"))
              .groupBy("host", "line").agg(F.count(F.lit(1)).alias("texts"), F.first("all_texts").alias("all_texts")).where(enough)
              .select("host", "line", F.lit(True).alias("spread")))
    removed = (repeated.join(spread, ["host", "line"], "left").where("common or spread").groupBy("row")
               .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed_lines")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return (measured.join(removed, "row", "left")
            .withColumns({"base_failed": failed, "removed_words": F.coalesce("removed_words", F.lit(0))})
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (100 * F.col("removed_words") <= removed_percent * F.col("n_words"))).alias("kept"),
                    "removed_words", "removed_lines", "host", "text_code"))


def line_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the measures behind each verdict."""
    return apply_line_rules(read_table_files(spark, data_dir, "documents")).drop("removed_lines", "host", "text_code")


def clean_by_line_rules(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and without lines common to their
    host; n_chars follows the text.  Each text is judged by itself, also where
    ids are missing or repeated."""
    columns = docs.columns
    # rows of equal id, host and text have equal verdicts
    verdicts = join_side(apply_line_rules(docs).where("not kept or removed_lines is not null").groupBy(F.col("doc_id").alias("_id"), F.col("host").alias("_host"), F.col("text_code").alias("_code"))
                         .agg(F.min("kept").alias("_kept"), F.flatten(F.collect_set("removed_lines")).alias("_lines")), "verdicts", 200_000)
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & (F.coalesce(F.col("source").cast("string"), F.lit("")) == F.col("_host"))
            & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_code")))
    rest = F.array_join(F.filter(F.split("text", "\n", -1), lambda x: ~F.array_contains("_lines", _line_code(x))), "\n")
    out = docs.join(verdicts, same, "left").where("coalesce(_kept, true)")
    out = out.withColumn("text", F.when(F.size("_lines") > 0, rest).otherwise(F.col("text")))
    return out.withColumn("n_chars", F.when(F.size("_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*columns)
