"""Token counts by byte-pair merging, without building token ids.

Each word starts as one symbol per byte.  A heap holds the adjacent pairs by
merge rank and a linked list holds the symbols; the lowest-ranked pair merges
until none is left.  A word's token count is its symbols minus its merges.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.sources.tables import read_table_files

KNOWN_CHUNKS = 700_000  # counts that a worker process remembers at most
_SEPARATORS = regex.compile("[\x1c-\x1f]")  # str.split() ends words at these, the split pattern does not


def _byte_symbols() -> dict[int, str]:
    """Byte -> the printable character that stands for it in merge lists:
    printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}


class PairMerger:
    """Counts the tokens of texts for a lower-casing byte-pair vocabulary with
    word ends, given as the JSON text of a ``tokenizers`` file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, splits = spec["model"], [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if model["type"] != "BPE" or [n["type"] for n in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"] or len(splits) != 1:
            raise ValueError("expected byte-pair merges behind NFC, white space and lower case normalisation and one split pattern")
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.word_end = model["end_of_word_suffix"] or ""
        bytes_as = _byte_symbols()
        names = [*bytes_as.values(), *(c + self.word_end for c in bytes_as.values()), *(x for m in merges for x in (*m, m[0] + m[1]))]
        ids = {name: k for k, name in enumerate(dict.fromkeys(names))}
        # symbols are numbers; a pair's key is left << 20 | right
        self.ranks = {ids[a] << 20 | ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.made = [ids[a + b] for a, b in merges]
        self.inner = [ids[bytes_as[b]] for b in range(256)]
        self.final = [ids[bytes_as[b] + self.word_end] for b in range(256)]
        self.word = regex.compile(splits[0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.known: dict[str, int] = {}

    def merged(self, symbols: list[int]) -> int:
        """How many merges apply to one word's symbols."""
        ranks, made, merges, last = self.ranks, self.made, 0, len(symbols)
        following, before = list(range(1, last + 1)), list(range(-1, last - 1))
        # heap entries are rank << 32 | position of the left symbol
        heap = [ranks[pair] << 32 | i for i in range(last - 1) if (pair := symbols[i] << 20 | symbols[i + 1]) in ranks]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = following[i]
            if j == last or symbols[i] < 0 or ranks.get(symbols[i] << 20 | symbols[j]) != rank:
                continue  # one of the two has merged since
            merges += 1
            symbols[i] = symbol = made[rank]
            symbols[j] = -1
            following[i] = after = following[j]
            if after < last:
                before[after] = i
                if (pair := symbol << 20 | symbols[after]) in ranks:
                    heapq.heappush(heap, ranks[pair] << 32 | i)
            if (left := before[i]) >= 0 and (pair := symbols[left] << 20 | symbol) in ranks:
                heapq.heappush(heap, ranks[pair] << 32 | left)
        return merges

    def word_tokens(self, word: str) -> int:
        spelled = word.encode()
        symbols = [self.inner[b] for b in spelled]
        symbols[-1] = self.final[spelled[-1]]
        return len(symbols) - self.merged(symbols)

    def count(self, text: str) -> int:
        total, known = 0, self.known
        if "<" in text:
            parts = self.special.split(text)
            total += len(parts) - 1
        else:
            parts = [text]
        for part in parts:
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            # white space ends every word, so counts are kept for whole chunks
            for chunk in part.split() if not _SEPARATORS.search(part) else [part]:
                n = known.get(chunk)
                if n is None:
                    if len(known) >= KNOWN_CHUNKS:
                        known.clear()
                    known[chunk] = n = sum(known.get(w) or self.word_tokens(w) for w in self.word.findall(chunk))
                total += n
        return total


_mergers: dict[str, PairMerger] = {}


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each text under the vocabulary
    file at the local path ``vocabulary``.  No begin or end token is counted;
    special strings inside a text count as one token each.  Null is empty: 0.
    An existing column named ``out_col`` is replaced."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.drop(out_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _mergers.get(definition.value)
        if merger is None:
            merger = _mergers[definition.value] = PairMerger(definition.value)
        for batch in batches:
            counts = pa.array([merger.count(t.as_py() or "") for t in batch.column(text_col)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, out_col])

    return kept.mapInArrow(run, kept.withColumn(out_col, F.lit(0).cast("long")).schema)


def token_counts_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """How many tokens each document has, and whether that exceeds a context
    window of ``limit``.  The vocabulary defaults to word_bpe_49k.json in the
    folder that TOKENIZER_DIR names."""
    docs = read_table_files(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
