"""Language identification with a byte-level CNN applied to fixed-size windows over the full text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from riskframe.functions.values import uniform
from riskframe.llm.batches import iter_block_slices, enumerate_runs, flatten_to_bytes
from riskframe.llm.byte_cnn import PAD_ID, MAX_KERNEL_WIDTH, ByteCNN
from riskframe.runtime import collect_bounded, ship_package, spread

WINDOW_BYTES = 128
# Windows overlap just enough for the widest kernel to cover every position.
WINDOW_STRIDE = WINDOW_BYTES - MAX_KERNEL_WIDTH + 1
WINDOWS_PER_TEXT = 8
MAX_LANGUAGES = 2_000
UNDETERMINED_LANGUAGE = "und"

# Each window's prediction is weighted by its number of ASCII letters and non-ASCII bytes.
_IS_LETTER_BYTE = np.array(
    [code >= 128 or chr(code).isalpha() for code in range(PAD_ID)] + [False]
)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _iter_window_batches(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield batches of windows beginning at ``starts``, padding positions at or beyond ``ends``."""
    for block in iter_block_slices(len(starts), 2_048):
        positions = starts[block, None] + np.arange(WINDOW_BYTES)
        yield block, np.where(
            positions < ends[block, None],
            data.take(positions, mode="clip"),
            np.int16(PAD_ID),
        )


@dataclass(frozen=True)
class LanguageIdModel:
    languages: list[str]
    network: ByteCNN

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its weighted mean probability across the text's windows."""
        data, offsets = flatten_to_bytes(texts)
        text_idx, window_idx = enumerate_runs(-(-np.diff(offsets) // WINDOW_STRIDE))
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            for block, windows in _iter_window_batches(
                data,
                offsets[text_idx] + WINDOW_STRIDE * window_idx,
                offsets[text_idx + 1],
            ):
                weights = _IS_LETTER_BYTE[windows].sum(axis=1, keepdims=True)
                np.add.at(
                    votes[:, 1:],
                    text_idx[block],
                    weights * self.network.predict(windows),
                )
        predictions = np.array([UNDETERMINED_LANGUAGE, *self.languages], object)[
            votes.argmax(axis=1)
        ]
        return predictions, votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-300)


def train_language_id_model(
    docs: DataFrame, max_windows: int = 96_000, steps: int = 800, seed: int = 42
) -> LanguageIdModel:
    """Train a model to predict ``lang`` from ``text``, using a sample of at most ``max_windows`` windows.

    Texts and window offsets are sampled by hash, balanced across languages where there is enough
    data, and windows are deduplicated. Rows with a null language or no letters are ignored.
    """
    labelled = docs.select("lang", "text").filter("lang is not null")
    lang_counts = dict(
        collect_bounded(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    if not lang_counts:
        return LanguageIdModel([], ByteCNN(0, seed))
    docs_per_lang = max_windows / WINDOWS_PER_TEXT / len(lang_counts)
    fractions = map_from_arrays(
        lit(list(lang_counts)), lit([docs_per_lang / n for n in lang_counts.values()])
    )
    sampled_docs = labelled.filter(
        (uniform("text", lit(seed)) < fractions[col("lang")]) & _has_letter()
    )
    exploded = sampled_docs.withColumn(
        "number", explode(lit(list(range(WINDOWS_PER_TEXT))))
    )
    n_valid_starts = greatest(octet_length("text") - WINDOW_BYTES, lit(0)) + 1
    start = (1 + pmod(xxhash64("text", "number"), n_valid_starts)).cast("int")
    windows_df = exploded.select(
        "lang",
        substring(col("text").cast("binary"), start, WINDOW_BYTES).alias("window"),
    )
    sample = (
        windows_df.distinct()
        .orderBy(xxhash64("lang", "window"))
        .limit(max_windows)
        .toArrow()
    )

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteCNN(len(languages), seed)
    if len(languages) > 1:
        data, offsets = flatten_to_bytes(sample["window"].combine_chunks())
        windows = np.concatenate(
            [
                batch
                for _, batch in _iter_window_batches(data, offsets[:-1], offsets[1:])
            ]
        )
        network.fit(windows, labels, steps, seed)
    return LanguageIdModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row of ``docs``, based only on its full text.

    Texts that are null or contain no letters get ``und`` with score 0, as does every text if the model
    had no training data. Ties go to the language that sorts first.
    """
    ship_package(docs.sparkSession)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions, scores = model.predict(batch["text"])
            columns = [
                batch["doc_id"],
                pa.array(predictions, pa.string()),
                pa.array(scores),
            ]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score"])

    text = when(_has_letter(), col("text").cast("binary")).alias("text")
    texts = spread(docs.select(col("doc_id").cast("long"), text))
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )
