"""What several text operators share: staged tables, words and shingles."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dqforge.session import scratch_path

SHINGLE_WORDS = 5

# How much text Python workers receive at once.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

# ASCII characters that are neither letters nor digits separate words.
_SEPARATORS = bytes(i if i >= 128 or chr(i) in string.ascii_letters + string.digits else 32 for i in range(256))

# Beyond ASCII, spaces and punctuation separate words, too.
_WIDE_SEPARATORS = re.compile("[\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u00d7\u00f7\u2000-\u206f\u2190-\u2bff\u3000-\u3004\u3008-\u3020\u3030\u30fb\ufe30-\ufe6f\uff00-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]+")
# Scripts written without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese. Each character is a word.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30fa\u30fc-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    This cuts lineage: a later reader survives the loss of the executors that
    did the work, and the planner knows the table's true size.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def map_texts(frame: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` for rows with long texts.

    Spark hands rows to Python in batches, of up to 64 MB unless the session
    says otherwise, and holds each several times over. If the session has no
    limit of its own, this sets one of 8 MB for it. A longer text is a batch alone.
    """
    conf = frame.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return frame.mapInArrow(function, schema)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_codes(text: str | None) -> np.ndarray:
    """One 32-bit code per word of the whole text.

    Words are runs of letters and digits, in lower case, or single characters
    of a script that is written without spaces. A null or empty text has none.
    """
    text = text or ""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", _WIDE_SEPARATORS.sub(" ", text))
    words = text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def shingle_codes(codes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit code for each run of ``width`` words; a shorter text is one shingle of all its words."""
    if not len(codes):
        return np.zeros(0, np.uint64)
    width = min(width, len(codes))
    count = len(codes) - width + 1
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + count] + np.uint64(1)
    return mixed(total)


def rows_of(batches: Iterator[pa.RecordBatch], key: str, text: str) -> Iterator[tuple]:
    """(key, text) of each row, one text at a time in Python's memory."""
    for batch in batches:
        keys = batch.column(key).to_pylist()
        for i, value in enumerate(batch.column(text)):
            yield keys[i], value.as_py()
