"""Benchmark decontamination by template canonicalisation.

Numbers, names and units are replaced with typed placeholders, and five-word
windows of the resulting templates are hash-joined between documents and
benchmark items.  The values behind the placeholders are then compared: a
question that was re-parameterised maps each of its values to one new value
wherever it stands, which chance matches of a template do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.tables import join_side
from dockyard.llm.words import FOLDED, Texts, mix, powers, prefix_sums, text_blocks, words_of
from dockyard.sources.tables import read_table_files

WINDOW = 5
PERCENT = 75
MIN_PLAIN_WORDS = 3  # of a window's words; fewer say nothing about its origin
FILTER_BITS = 20
#: units of measure, singular and plural, without case
UNITS = """mm cm m km in ft yd mi mg g kg t lb lbs oz ml l gal s sec min h hr hrs ms hz khz mhz ghz w kw mw v kv a ma j kj cal kcal pa kpa psi
k c f usd eur gbp dollar dollars euro euros pound pounds cent cents meter meters metre metres kilometer kilometers kilometre kilometres
centimeter centimeters mile miles foot feet inch inches yard yards gram grams kilogram kilograms ton tons tonnes ounce ounces liter liters
litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years degree degrees percent""".split()

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_WORD_CODES = np.where(_LETTER | _DIGIT, FOLDED, np.uint64(0))
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[[ord(c) for c in ".!?:"]] = True
_FACTORS = mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
_NUMBER, _NAME, _UNIT = np.array([1, 2, 3], np.uint64)


class Windows(NamedTuple):
    """Of each window: row, first word's number in the text, template fingerprint, what
    the placeholders stand for (0: a plain word), and whether it still has enough plain
    words if all capitalised ones are names."""
    row: np.ndarray
    place: np.ndarray
    code: np.ndarray
    values: np.ndarray
    sure: np.ndarray


def _plain_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Word fingerprints that ignore punctuation after the word."""
    sums = prefix_sums(data, _WORD_CODES)
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def _unit_codes() -> np.ndarray:
    joined = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    end = np.cumsum([len(u) + 1 for u in UNITS]) - 1
    return np.sort(_plain_codes(joined, end - [len(u) for u in UNITS], end))


def template_windows(texts: Texts) -> Windows:
    """Every window of the texts that has enough plain words.

    A capitalised word that opens a sentence may be a name or not, so its windows come
    in both readings.  Several names in a row are one placeholder: a full name can take
    the place of a first name."""
    data, words = texts.data, words_of(texts)
    none = np.zeros(0, np.int64)
    if not len(words.start):
        return Windows(none, none, none.astype(np.uint64), np.zeros((0, WINDOW), np.uint64), none.astype(bool))
    code = _plain_codes(data, words.start, words.end)
    counts = lambda flags: np.add.reduceat(np.append(flags[data].astype(np.int32), 0), np.stack([words.start, words.end], 1).reshape(-1))[::2]
    number = (counts(_DIGIT) > 0) & (counts(_LETTER) == 0)
    follows = np.append(False, words.row[1:] == words.row[:-1])  # another word of the text stands before
    ends = _SENTENCE_END[data[words.end - 1]]
    opens = ~follows | np.append(False, ends[:-1])
    opens |= data[np.maximum(words.start - 1, 0)] == 10
    first = data[words.start]
    capital = (first >= 65) & (first <= 90) & ~number
    unit = np.isin(code, _unit_codes()) & follows & np.append(False, number[:-1])
    place = np.arange(len(code)) - np.searchsorted(words.row, words.row)

    def reading(name: np.ndarray) -> tuple[np.ndarray, ...]:
        kind = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
        run_on = (kind == _NAME) & np.append(False, (kind[:-1] == _NAME) & ~ends[:-1]) & follows
        at = np.flatnonzero(~run_on)  # the words, with each run of names as one
        kind, row = kind[at], words.row[at]
        own = np.add.reduceat(code, at)
        template, value = np.where(kind > 0, kind, own), np.where(kind > 0, own, np.uint64(0))
        n = max(0, len(at) - WINDOW + 1)
        total, plain, opening = np.zeros(n, np.uint64), np.zeros(n, np.int64), np.zeros(n, bool)
        for k in range(WINDOW):
            total += template[k:k + n] * _FACTORS[k]
            plain += kind[k:k + n] == 0
            opening |= (opens & capital)[at[k:k + n]]
        good = (row[:n] == row[WINDOW - 1:]) & (plain >= MIN_PLAIN_WORDS) if n else np.zeros(0, bool)
        values = np.lib.stride_tricks.sliding_window_view(value, WINDOW)[good] if n else np.zeros((0, WINDOW), np.uint64)
        return at[:n][good], mix(total[good]), values, opening[good]

    (at, total, values, opening), (at_2, total_2, values_2, opening_2) = reading(capital & ~opens), reading(capital)
    sure = ~opening | np.isin(at, at_2)
    at = np.concatenate([at, at_2[opening_2]])
    return Windows(words.row[at], place[at], np.concatenate([total, total_2[opening_2]]), np.concatenate([values, values_2[opening_2]]),
                   np.concatenate([sure, np.ones(int(opening_2.sum()), bool)]))


def _windows(wanted: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                found = template_windows(texts)
                if wanted is not None:
                    hit = wanted[found.code >> np.uint64(64 - FILTER_BITS)]
                    found = Windows(*(x[hit] for x in found))
                ids = batch.column("id").take(pa.array(found.row + texts.first_row))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(found.values).reshape(-1).view(np.int64)), WINDOW)
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.place), pa.array(found.code.view(np.int64)), lists.cast(pa.list_(pa.int64())), pa.array(found.sure)],
                                                 ["id", "place", "code", "slots", "sure"])
    return run


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
                 percent: int = PERCENT) -> DataFrame:
    """(id, item, n_windows, n_found, n_values, n_changed): the documents that somewhere
    hold at least ``percent`` of a benchmark item's template windows, in about the item's
    order, with consistent placeholder values; n_changed of the n_values differ from the
    item's own, so 0 means a verbatim copy.  The figures are those of the best such place.

    Each stretch of about the item's length is judged by itself, so a document may
    hold several versions of a question.  An item value that the stretch has in its place
    is settled.  The others are consistent if they number at least ``percent`` of the
    distinct values found in their places, that is, if each has one partner.
    Items or documents of fewer than five words, null or empty texts match
    nothing.  Repeated rows give one result row.  Other columns are ignored."""
    pick = lambda df, key: df.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))
    shape = "id long, place long, code long, slots array<long>, sure boolean"
    every = pick(benchmark, item_col).mapInArrow(_windows(None), shape).distinct()
    # windows that say little once names are set aside count only where an item has no others
    items = (every.withColumn("any_sure", F.max("sure").over(Window.partitionBy("id"))).where("sure or not any_sure")
             .select(F.col("id").alias("item"), F.col("place").alias("item_place"), "code", F.col("slots").alias("own")))
    # a bitmap of fixed size keeps windows that no item has out of the shuffle
    bits = items.select(F.shiftrightunsigned("code", 64 - FILTER_BITS).alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[bits] = True
    found = pick(docs, id_col).mapInArrow(_windows(wanted), shape).select("id", "place", "code", "slots")

    sizes = items.groupBy("item").agg(F.countDistinct("item_place").alias("n_windows"), (F.max("item_place") + WINDOW).alias("reach"))
    # where an item would begin; two overlapping rows of stretches, so that each place lies well within one
    start = F.col("place") - F.col("item_place")
    stretches = F.array(F.floor(start / F.col("reach")) * 2, F.floor(start / F.col("reach") + 0.5) * 2 + 1)
    both = (found.join(items.join(sizes, "item"), "code").withColumn("stretch", F.explode(stretches)).groupBy("id", "item", "stretch", "n_windows", "item_place")
            .agg(F.array_distinct(F.flatten(F.collect_set(F.filter(F.arrays_zip("own", "slots"), lambda x: x["own"] != 0)))).alias("pairs")))
    pairs = F.array_distinct(F.flatten(F.collect_set("pairs")))
    owners = lambda found: F.array_distinct(F.transform(found, lambda x: x["own"]))
    unchanged = owners(F.filter("pairs", lambda x: x["own"] == x["slots"]))
    judged = (both.groupBy("id", "item", "stretch", "n_windows").agg(F.count("item_place").alias("n_found"), pairs.alias("pairs"))
              .where(100 * F.col("n_found") >= percent * F.col("n_windows"))
              .withColumn("same", unchanged).withColumn("changed", F.filter("pairs", lambda x: ~F.array_contains("same", x["own"])))
              .withColumns({"n_values": F.size(owners(F.col("pairs"))).cast("long"), "n_changed": F.size(owners(F.col("changed"))).cast("long")})
              .where(100 * F.col("n_changed") >= percent * F.size("changed")))
    return (judged.groupBy("id", "item").agg(F.max(F.struct("n_found", -F.col("n_changed"), "n_windows", "n_values", "n_changed")).alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.n_windows", "best.n_found", "best.n_values", "best.n_changed"))


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, verbatim or with other numbers and names."""
    return contaminated(read_table_files(spark, data_dir, "documents"), read_table_files(spark, data_dir, "benchmark"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item.  Rows without an id stay."""
    return docs.join(join_side(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti")
