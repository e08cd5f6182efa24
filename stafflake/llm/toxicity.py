"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on word labels. Its marginals provide both the spans and the features for the
document score. When only documents are labelled, ``word_labels`` derives the word labels first.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stafflake.frames import spread
from stafflake.llm.batches import ddl_to_arrow_schema, slices
from stafflake.llm.corpus import select_texts
from stafflake.llm.crf import TokenChain, CrfModel, fit_crf
from stafflake.llm.training import Calibration, SampleBound, sample_by_label
from stafflake.llm.word_labels import Spans, label_words
from stafflake.llm.words import Tokenizer, TokenizedTexts

_SCORE_SCHEMA = "doc_id long, score double, spans array<struct<start: int, end: int, marginal: double>>"
# Features are the word and its stem; the stem generalises to word forms not seen in training.
_STEM_LENGTH = 5


class LabelledExample(NamedTuple):
    """A labelled text. Words that start within ``spans`` (code point offsets) are toxic."""

    text: str
    is_toxic: bool
    spans: Spans = ()


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF word tagger and the calibration that maps its marginals to a document score."""

    field: CrfModel
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    toxic_sample: SampleBound = SampleBound(rows=5000, text_bytes=6 << 20),
    clean_sample: SampleBound = SampleBound(rows=15_000, text_bytes=14 << 20),
    known_words: Sequence[str] = (),
) -> ToxicityModel:
    """Fit a model on size-limited samples, using ``labels`` (``doc_id``, ``label``; 1 is toxic).

    ``known_words`` are tagged in toxic documents regardless of frequency. If there are no toxic
    examples, every text scores close to 0.
    """
    sample = sample_by_label(docs, labels, {0: clean_sample, 1: toxic_sample})
    return fit_to_texts(sample[1], sample[0], known_words)


def fit_to_texts(
    toxic_texts: Sequence[str],
    clean_texts: Sequence[str],
    known_words: Sequence[str] = (),
) -> ToxicityModel:
    """Fit a model on in-memory texts."""
    spans = label_words(toxic_texts, clean_texts, known_words)
    positives = [
        LabelledExample(text, True, text_spans)
        for text, text_spans in zip(toxic_texts, spans, strict=True)
    ]
    return fit_to_examples(
        positives + [LabelledExample(text, False) for text in clean_texts]
    )


def fit_to_examples(examples: Sequence[LabelledExample]) -> ToxicityModel:
    """Fit a model on examples with word-level labels, such as human annotations."""
    if not any(example.is_toxic for example in examples):
        return ToxicityModel(fit_crf([]), Calibration(np.zeros(3), -20.0))
    shuffled = [
        examples[index] for index in np.random.default_rng(0).permutation(len(examples))
    ]
    texts, is_toxic, spans = zip(*shuffled)
    tagged, bounds = [], []
    for chunk_start, words in Tokenizer(keep_punctuation=False).in_parts(texts):
        in_span = np.zeros(len(words.letters), dtype=bool)
        for offset, text_spans in zip(words.text_starts[:-1], spans[chunk_start:]):
            for start, end in text_spans:
                in_span[offset + start : offset + end] = True
        tagged.append((_build_chain(words), in_span[words.starts]))
        bounds.append(words.bounds)
    crf = fit_crf(tagged)
    features = [
        _compute_document_features(crf.marginals(chain), offsets)
        for (chain, _), offsets in zip(tagged, bounds)
    ]
    return ToxicityModel(
        crf, Calibration.fit(np.vstack(features), np.array(is_toxic), ridge=1.0)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, span_threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and toxic ``spans``.

    A span covers consecutive words whose marginals meet the threshold. It holds the ``start`` and
    exclusive ``end`` in code points, and its maximum ``marginal``. Rows are scored independently,
    so duplicates and null ids pass through. Null and empty texts score like texts with no toxic
    words. Long texts are processed as a single sequence. Other columns are ignored, and empty
    input produces empty output.
    """
    schema = ddl_to_arrow_schema(_SCORE_SCHEMA)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(keep_punctuation=False)
        for batch in slices(batches):
            words = tokenizer(batch["text"].to_pylist())
            marginals = model.field.marginals(_build_chain(words))
            # Round off floating-point noise that depends on the other texts in the batch.
            scores = model.calibration(
                _compute_document_features(marginals, words.bounds)
            ).round(9)
            spans = _extract_spans(words, marginals, span_threshold)
            yield pa.record_batch([batch["doc_id"], scores, spans], schema=schema)

    return spread(select_texts(docs)).mapInArrow(score_batches, _SCORE_SCHEMA)


def _build_chain(words: TokenizedTexts) -> TokenChain:
    features = np.stack([words.hashes(), ~words.hashes(_STEM_LENGTH)])
    return TokenChain(features, np.diff(words.text_of_word, prepend=-1) > 0)


def _compute_document_features(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's maximum marginal and its saturated soft count and fraction of toxic words."""
    lengths = np.diff(bounds)
    max_marginal, soft_count = np.zeros((2, len(lengths)))
    offsets = bounds[:-1][lengths > 0]
    max_marginal[lengths > 0] = np.maximum.reduceat(marginals, offsets)
    soft_count[lengths > 0] = np.add.reduceat(marginals**2, offsets)
    fraction = soft_count / np.maximum(lengths, 1)
    return np.column_stack(
        [max_marginal, soft_count / (soft_count + 2), fraction / (fraction + 0.01)]
    )


def _extract_spans(
    words: TokenizedTexts, marginals: np.ndarray, threshold: float
) -> list[list[tuple]]:
    spans = [[] for _ in words.bounds[1:]]
    toxic_idx = np.flatnonzero(marginals >= threshold)
    breaks = np.flatnonzero(
        (np.diff(toxic_idx) > 1) | (np.diff(words.text_of_word[toxic_idx]) > 0)
    )
    for run in filter(len, np.split(toxic_idx, breaks + 1)):
        span = (*words.span(run[0], run[-1] + 1), round(marginals[run].max(), 9))
        spans[words.text_of_word[run[0]]].append(span)
    return spans
