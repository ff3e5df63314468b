"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs, one of the texts known
to be good and one of the whole corpus, give each document an importance
weight: the ratio of its probabilities.  Adding Gumbel noise to the log-weights
and keeping the k largest draws k documents without replacement in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.tables import written
from dockyard.llm.words import Texts, mix, text_blocks, words_of
from dockyard.sources.tables import read_table_files

BUCKETS = 1 << 16
TARGET_TEXTS = 20_000  # known good texts that the target model is fitted on, at most
_CELLS = 50_000


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of each word and each pair of neighbouring words, with case."""
    words = words_of(texts, fold=False)
    code, row = words.code, words.row
    together = row[1:] == row[:-1]
    pairs = mix(code[1:] + code[:-1] * np.uint64(3))[together]
    return np.concatenate([row, row[1:][together]]), (np.concatenate([code, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False)
        for texts in text_blocks(batch.column("text")):
            row, bucket = _ngrams(texts)
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            total[1] += np.bincount(bucket[good[row + texts.first_row]], minlength=BUCKETS)
    used = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["bucket", "raw", "target"])


def _kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value: counts in cells, then in cells of the right cell."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        inside = values.where(F.col(column).between(low, high))
        cell = F.floor((F.col(column) - F.lit(low)) / F.lit(high - low) * _CELLS)
        cells = inside.groupBy(cell.alias("cell")).agg(F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).toPandas()
        cells = cells.sort_values("cell", ascending=False)
        above = cells["n"].cumsum()
        right = int(np.searchsorted(above.to_numpy(), k))
        k -= int(above.iloc[right] - cells["n"].iloc[right])
        low, high = float(cells["low"].iloc[right]), float(cells["high"].iloc[right])
    return low


def resample_by_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                        keep_share: float | None = None, seed: int = 0, target_texts: int = TARGET_TEXTS) -> DataFrame:
    """Per row: id, log_weight (natural log of target over raw probability)
    and kept (drawn into the sample).

    The sample holds ``keep_share`` of the rows; by default the share of good
    rows among the labelled ones.  The target model is fitted on up to
    ``target_texts`` good texts drawn by a hash of the id, the raw model on all
    texts.  Null or empty text has log_weight 0.  Equal keys at the threshold
    are all kept.  Without good labels all weights are 0 and the draw is
    uniform; without any labels everything is kept."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if keep_share is None:
        known = labels.where(F.col(label_col).isin(0, 1)).agg(F.avg(F.col(label_col).cast("double"))).first()[0]
        keep_share = 1.0 if known is None else known
    good = (labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("id")).distinct().orderBy(F.xxhash64(F.lit(seed), "id"), "id")
            .limit(target_texts).withColumn("good", F.lit(True)))
    marked = docs.join(F.broadcast(good), "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = (marked.mapInArrow(_counts, "bucket long, raw long, target long").groupBy("bucket")
              .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    raw[counts["bucket"].to_numpy(np.int64)] += counts["raw"]
    target[counts["bucket"].to_numpy(np.int64)] += counts["target"]
    ratio = np.log(target / target.sum()) - np.log(raw / raw.sum()) if target.sum() > BUCKETS else np.zeros(BUCKETS)
    model = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [np.zeros(0)]
            for texts in text_blocks(batch.column("text")):
                row, bucket = _ngrams(texts)
                weights.append(np.bincount(row, model.value[bucket], len(texts.offsets) - 1))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(weights))], ["id", "log_weight"])

    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed + 1), "id"), 11).cast("double") + 0.5) * F.lit(2.0 ** -53)
    keyed = written(docs.mapInArrow(run, "id long, log_weight double").withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    size = round(keep_share * keyed.count())
    least = _kth_largest(keyed, "key", size) if size else float("inf")
    return keyed.select(F.col("id").alias(id_col), "log_weight", (F.col("key") >= least).alias("kept"))


def quality_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a draw by resemblance to known good texts keeps."""
    return resample_by_quality(read_table_files(spark, data_dir, "documents"), read_table_files(spark, data_dir, "labels"))
