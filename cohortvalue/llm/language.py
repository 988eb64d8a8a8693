"""Language identification with a small convolutional network on UTF-8 bytes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    octet_length,
    substring,
    when,
)

from cohortvalue.functions.numeric import hash_bucket, hash_fraction
from cohortvalue.llm.frames import utf8_bytes, with_struct_fields
from cohortvalue.llm.kernels.byte_network import ByteNetwork, pad_windows
from cohortvalue.llm.tasks import make_batch_udf
from cohortvalue.operators.joins import Lookup

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageSettings:
    """Network architecture and training hyperparameters.

    Training uses one excerpt of ``excerpt_bytes`` from each of at most ``max_training_rows`` labelled texts, which
    bounds memory usage. Inference reads every byte, at a cost proportional to the number of filters; a few dozen
    filters are enough for a handful of languages.
    """

    window_bytes: int = 128
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    dimensions: int = 8
    max_training_rows: int = 8000
    excerpt_bytes: int = 1024
    steps: int = 500
    windows_per_step: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its output classes."""

    languages: tuple[str, ...]
    network: ByteNetwork
    window_bytes: int

    def predict(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add each document's most likely language as ``lang_pred`` and its probability as ``score``.

        The full text is split into fixed-length windows, whose probabilities are averaged, weighted by byte length.
        Ties resolve to the language that sorts first. Null texts and texts without letters get ``und`` with a score
        of 0, as do all texts if the model had no training data. Rows are classified independently without a shuffle,
        so duplicate rows get the same prediction and empty input produces empty output.
        """
        classify_udf = make_batch_udf(
            partial(_classify, model=self), "lang_pred string, score double"
        )
        return with_struct_fields(
            documents,
            classify_udf(
                utf8_bytes(when(col(text_col).rlike(LETTER_PATTERN), col(text_col)))
            ),
        )


def fit_language_model(
    df: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on a bounded sample balanced across languages. Rows with no label or no letters are ignored.

    Training is deterministic: all sampling depends only on the texts, their labels and the seed.
    """
    sample = _sample_excerpts(
        df.select(col(lang_col).alias("lang"), col(text_col).alias("text")), settings
    )
    excerpts = {
        lang: [bytes(row.excerpt) for row in rows]
        for lang, rows in groupby(sample, lambda row: row.lang)
    }
    rng = np.random.default_rng(settings.seed)
    network = ByteNetwork(
        len(excerpts),
        settings.widths,
        settings.filters_per_width,
        settings.dimensions,
        rng,
    )
    if excerpts:
        batches = [
            _sample_training_batch(list(excerpts.values()), settings, rng)
            for _ in range(settings.steps)
        ]
        network.train(batches, settings.learning_rate)
    return LanguageModel(tuple(excerpts), network, settings.window_bytes)


def _sample_excerpts(labelled_df: DataFrame, settings: LanguageSettings) -> list[Row]:
    """Collect a stratified sample with roughly the same number of excerpts per language, sorted by language."""
    valid_df = labelled_df.filter(isnotnull("lang") & col("text").rlike(LETTER_PATTERN))
    lang_stats = Lookup.of(
        valid_df.groupBy("lang").agg(
            count("*").alias("n_texts"), F.min(_sampling_key(settings)).alias("lowest")
        )
    )
    quota = settings.max_training_rows / max(lang_stats.table.count(), 1)

    # Estimate each text's rank within its language to avoid a sort. Every language has a text with rank 0.
    rank = (_sampling_key(settings) - col("lowest")) * col("n_texts")
    n_start_positions = greatest(
        octet_length("text") - settings.excerpt_bytes + 1, lit(1)
    )
    excerpt = substring(
        utf8_bytes("text"),
        hash_bucket(n_start_positions, "text") + 1,
        settings.excerpt_bytes,
    )
    ranked_df = lang_stats.attach(valid_df, ["lang"]).select(
        "lang", excerpt.alias("excerpt"), rank.alias("rank")
    )
    return sorted(
        ranked_df.filter(col("rank") < quota)
        .orderBy("rank", "lang")
        .take(settings.max_training_rows)
    )


def _sampling_key(settings: LanguageSettings) -> Column:
    return hash_fraction(lit(settings.seed), "text")


def _sample_training_batch(
    excerpts: Sequence[Sequence[bytes]],
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample random windows and their labels. About half are truncated to mimic short texts and trailing windows."""
    batch_size = settings.windows_per_step
    labels = rng.integers(len(excerpts), size=batch_size)
    lengths = np.minimum(
        rng.integers(max(settings.widths), 2 * settings.window_bytes, batch_size),
        settings.window_bytes,
    )
    windows = []
    for label, length, (excerpt_frac, start_frac) in zip(
        labels.tolist(), lengths.tolist(), rng.random((batch_size, 2)).tolist()
    ):
        excerpt = excerpts[label][int(excerpt_frac * len(excerpts[label]))]
        start = int(start_frac * max(len(excerpt) - length + 1, 1))
        windows.append(excerpt[start : start + length].lower())
    return pad_windows(windows, settings.window_bytes), labels


def _classify(texts: Sequence[bytes], model: LanguageModel) -> list[tuple[str, float]]:
    length = model.window_bytes
    indexed_windows = (
        (text_index, content[start : start + length].lower())
        for text_index, content in enumerate(texts if model.languages else [])
        for start in range(0, len(content), length)
    )
    scores = np.zeros((len(texts), len(model.languages)))
    while batch := list(islice(indexed_windows, WINDOW_BATCH_SIZE)):
        text_indices, windows = zip(*batch)
        sizes = np.array([len(window) for window in windows])
        np.add.at(
            scores,
            list(text_indices),
            model.network.probabilities(pad_windows(windows, length)) * sizes[:, None],
        )
    return [
        (
            (model.languages[row.index(max(row))], max(row) / sum(row))
            if any(row)
            else (UNDETERMINED, 0.0)
        )
        for row in scores.tolist()
    ]
