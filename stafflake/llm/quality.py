"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. The difference between a text's two
compressed sizes, normalized by its length in bytes, is calibrated on a holdout set.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.frames import spread
from stafflake.llm.batches import slices
from stafflake.llm.corpus import row_struct, select_texts
from stafflake.llm.training import Calibration, SampleBound, sample_by_label

# Texts are compressed in short windows. Compressed whole, a long text would mostly back-reference
# itself instead of the dictionary, and the two sizes would converge.
_WINDOW_BYTES = 256
_COMPRESSION_LEVEL = 3
# Smoothing term added to a text's length, so a byte saved by chance barely affects a short text.
_PRIOR_BYTES = 64
# Dictionary training fails with fewer windows than this.
_MIN_WINDOWS = 16


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries, sized at fit time, and the calibration of their difference."""

    good: bytes
    bad: bytes
    calibration: Calibration

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is good."""
        return self.calibration(_compute_features(texts, self.good, self.bad))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limit_per_label: SampleBound = SampleBound(rows=4000, text_bytes=8 << 20),
    dictionary_bytes: int = 32 << 10,
) -> QualityModel:
    """Fit a model on a bounded sample, using ``labels`` (``doc_id``, ``label``; 1 is good).

    Half the sample trains the dictionaries, and the other half is held out for calibration. With no
    labels, every text scores 0.5. With only one class, every score is biased toward that class.
    """
    sample = sample_by_label(docs, labels, {0: limit_per_label, 1: limit_per_label})
    bad_texts, good_texts = (
        [text.encode() for text in sample[label]] for label in (0, 1)
    )
    if not bad_texts or not good_texts:
        prior_log_odds = float(np.log((len(good_texts) + 1) / (len(bad_texts) + 1)))
        return QualityModel(b"", b"", Calibration(np.zeros(2), prior_log_odds))
    good_dictionary = _build_dictionary(good_texts[::2], dictionary_bytes)
    bad_dictionary = _build_dictionary(bad_texts[::2], dictionary_bytes)
    holdout_good = good_texts[1::2] or good_texts
    holdout_bad = bad_texts[1::2] or bad_texts
    features = _compute_features(
        holdout_good + holdout_bad, good_dictionary, bad_dictionary
    )
    is_good = np.repeat([1, 0], [len(holdout_good), len(holdout_bad)])
    return QualityModel(
        good_dictionary, bad_dictionary, Calibration.fit(features, is_good)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a quality ``score`` from 0 to 1; higher is better.

    Rows are scored independently, so duplicate rows and null ids pass through. Null and empty texts
    get the calibrated score for a size difference of zero. Long texts are scored in full. Other
    columns are ignored, and empty input gives empty output.
    """
    return _with_scores(select_texts(docs), model).select("doc_id", "score")


def filter_by_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with all columns unchanged."""
    scored = _with_scores(select_texts(docs, row_struct(docs)), model)
    return scored.filter(scored["score"] >= threshold).select("row.*")


def _with_scores(texts: DataFrame, model: QualityModel) -> DataFrame:
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": column.cast(pa.large_binary())})])
        scores = [model.scores(batch["text"].to_pylist()) for batch in batches]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return spread(texts).withColumn("score", score("text"))


def _split_windows(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _WINDOW_BYTES]
        for start in range(0, len(text), _WINDOW_BYTES)
    )


def _build_dictionary(texts: Iterable[bytes], dictionary_bytes: int) -> bytes:
    windows = [window for text in texts for window in _split_windows(text)]
    if len(windows) < _MIN_WINDOWS or sum(map(len, windows)) < _WINDOW_BYTES:
        return b"".join(windows)
    return zstandard.train_dictionary(
        dictionary_bytes, windows, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(map(len, map(compress, _split_windows(text)))) for text in texts],
        dtype=float,
    )


def _compute_features(
    texts: Sequence[bytes], good_dictionary: bytes, bad_dictionary: bytes
) -> np.ndarray:
    """Return each text's per-byte savings from the good dictionary and its inverse length."""
    bytes_saved = _compressed_sizes(texts, bad_dictionary) - _compressed_sizes(
        texts, good_dictionary
    )
    smoothed_lengths = (
        np.array([len(text) for text in texts], dtype=float) + _PRIOR_BYTES
    )
    return np.column_stack(
        [bytes_saved / smoothed_lengths, _PRIOR_BYTES / smoothed_lengths]
    )
