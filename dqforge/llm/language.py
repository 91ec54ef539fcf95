"""Language identification with string kernels.

Two texts are alike by the character n-grams (one to three characters) that
both contain: a blended-spectrum presence kernel, normalised by the number of
n-grams in each. The kernel is approximated from a few landmark texts (the
Nyström method), and one ridge regression per language separates it from the
rest. Because presence kernels are inner products, the fitted model folds into
one weight per n-gram and language, and a batch of texts is scored by a single
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dqforge.llm.shared import map_texts, rows_of, table

# N-grams share this many hashed places.
PLACES_BITS = 15
LONGEST_GRAM = 3
UNDETERMINED = "und"

# Bounds of what is learned from: labelled texts per language, and landmarks in all.
TRAINING_TEXTS = 400
LANDMARKS = 300
RIDGE = 1e-3

_FACTORS = (2654435761, 2246822519, 3266489917)


def gram_places(text: str) -> np.ndarray:
    """Hashed places of the n-grams in a whole text; digits and ASCII punctuation count as spaces."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    ascii_other = (chars < 97) | ((chars > 122) & (chars < 128))
    chars = np.where(ascii_other, np.uint32(32), chars)
    places, rolling = [], np.zeros(len(chars), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        if len(chars) < n:
            break
        rolling = rolling[: len(chars) - n + 1] * np.uint32(_FACTORS[1]) + (chars[n - 1 :] + np.uint32(n)) * np.uint32(_FACTORS[0])
        places.append(((rolling ^ (rolling >> np.uint32(15))) * np.uint32(_FACTORS[2])) >> np.uint32(32 - PLACES_BITS))
    return np.concatenate(places) if places else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and one weight per n-gram place and language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The best language's position and its score from 0 to 1, for each text."""
        present = np.zeros((len(texts), 1 << PLACES_BITS), np.float32)
        for i, text in enumerate(texts):
            present[i, gram_places(text)] = 1
        norms = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        margins = (present @ self.weights) / norms
        best = margins.argmax(axis=1)
        return best, np.clip((margins[np.arange(len(texts)), best] + 1) / 2, 0, 1)


def _unit_rows(bits: list[bytes]) -> np.ndarray:
    """Normalised presence rows from packed bits."""
    present = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8)).reshape(len(bits), -1).astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


def fit(bits: list[bytes], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regressions on packed n-gram presence rows.

    Rows are unpacked a few at a time, so memory holds little more than the landmarks.
    """
    languages = tuple(sorted(set(labels)))
    chosen = _unit_rows([bits[i] for i in np.linspace(0, len(bits) - 1, min(landmarks, len(bits))).astype(int)])
    among = chosen @ chosen.T
    to_landmarks = np.concatenate([_unit_rows(bits[i : i + 200]) @ chosen.T for i in range(0, len(bits), 200)])
    targets = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    # Each language's texts weigh the same in all, however many there are.
    share = np.array([1 / labels.count(x) for x in labels])[:, None]
    system = to_landmarks.T @ (to_landmarks * share) + ridge * among + 1e-6 * np.eye(len(chosen))
    solved = np.linalg.solve(system, to_landmarks.T @ (targets * share))
    return LanguageModel(languages, (chosen.T @ solved.astype(np.float32)).astype(np.float32))


def held_out(key: Column) -> Column:
    """Rows kept for testing: crc32 of the id as text, modulo 5, is 0. A null id is not held out."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, texts_per_language: int = TRAINING_TEXTS, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn from a sample of labelled texts that are not held out.

    The sample is chosen by a hash of the id and holds about
    ``texts_per_language`` whole texts of each language, at most twice that;
    only their n-gram presence (4 KB a text) reaches the driver. Without any
    labelled text there is no model.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.where(~held_out(F.col("key")) & F.col("key").isNotNull() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("key"), F.lit(1_000_000_000))
    wanted = F.create_map(
        *[F.lit(x) for name, n in counts.items() for x in (name, min(1_000_000_000, int(1.2e9 * texts_per_language / n) + 1))]
    )

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = []
            for value in batch.column(0):
                row = np.zeros(1 << PLACES_BITS, bool)
                row[gram_places(value.as_py())] = True
                bits.append(np.packbits(row).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), batch.column(1), batch.column(2)], names=["bits", "lang", "draw"])

    sample = rows.withColumn("draw", draw).where(F.col("draw") < wanted[F.col("lang")]).select("text", "lang", "draw")
    found: dict[str, list] = {name: [] for name in counts}
    for r in sorted(map_texts(sample, presence, "bits binary, lang string, draw long").collect(), key=lambda r: (r["draw"], bytes(r["bits"]))):
        if len(found[r["lang"]]) < 2 * texts_per_language:
            found[r["lang"]].append(r)
    # Languages alternate, so that evenly spaced landmarks cover all of them.
    chosen = sorted(((i / len(own), r["lang"], r["bits"]) for own in found.values() for i, r in enumerate(own)), key=lambda x: x[:2])
    if not chosen:
        return None
    return fit([bytes(bits) for *_, bits in chosen], [name for _, name, _ in chosen])


def classify(documents: DataFrame, model: LanguageModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict the language of every whole text: doc_id, held_out, lang_pred, score.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model. Rows are independent; other columns are ignored.
    """
    # 128 KB for each language, as plain values: executors may lack this package.
    shared = documents.sparkSession.sparkContext.broadcast(model and (model.languages, model.weights))

    def scored(keys: list, texts: list, into: list) -> None:
        fitted = LanguageModel(*shared.value)
        best, scores = fitted.score(texts)
        into.extend((k, fitted.languages[b], float(s)) for k, b, s in zip(keys, best, scores))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, keys, texts = [], [], []
        pack = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.float64()))], names=["key", "lang_pred", "score"]
        )
        for k, value in rows_of(batches, "key", "text"):
            if shared.value is None or not any(map(str.isalpha, value or "")):
                out.append((k, UNDETERMINED, 0.0))
            else:
                keys.append(k)
                texts.append(value)
            if len(texts) == 64:
                scored(keys, texts, out)
                keys, texts = [], []
            if len(out) >= 10_000:
                yield pack()
                out = []
        if texts:
            scored(keys, texts, out)
        if out:
            yield pack()

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return map_texts(rows, predict, "key long, lang_pred string, score double").select(
        F.col("key").alias("doc_id"), held_out(F.col("key")).alias("held_out"), "lang_pred", "score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    documents = table(spark, folder, "documents")
    return classify(documents, train(documents))
