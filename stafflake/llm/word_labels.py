"""Weak supervision: derive word-level toxicity labels from document-level labels.

A word is labelled toxic if it occurs in toxic documents, in many distinct contexts, far more often
than expected by chance. Each word is scored with a likelihood ratio.
"""

from collections.abc import Sequence

import numpy as np

from stafflake.llm.words import Tokenizer

Spans = Sequence[tuple[int, int]]

# Priors: the odds that a word is toxic, and the probability that a text with such a word is toxic.
_TOXIC_WORD_ODDS = 1e-4
_TOXIC_GIVEN_WORD = 0.9
_PASSES = 3


def label_words(
    toxic_texts: Sequence[str],
    clean_texts: Sequence[str],
    known_words: Sequence[str] = (),
) -> list[Spans]:
    """Return a possibly empty list of toxic word spans for each toxic text."""
    tokenizer = Tokenizer(keep_punctuation=False)
    lexicon = _find_toxic_words(
        tokenizer, toxic_texts, clean_texts, known=tokenizer(known_words).hashes()
    )
    spans = [[] for _ in toxic_texts]
    for chunk_start, words in tokenizer.in_parts(toxic_texts):
        for word_idx in np.flatnonzero(np.isin(words.hashes(), lexicon)):
            spans[chunk_start + words.text_of_word[word_idx]].append(
                words.span(word_idx, word_idx + 1)
            )
    return spans


def _find_toxic_words(
    tokenizer: Tokenizer,
    toxic_texts: Sequence[str],
    clean_texts: Sequence[str],
    known: np.ndarray,
) -> np.ndarray:
    """Return the hashes of words that predict toxicity, including the ``known`` hashes.

    A word's support (document frequency) is capped at its number of distinct neighbours, so that
    duplicates of one toxic text do not flag all its rare words. Later passes consider only toxic
    texts that contain no selected word yet, where lower support is sufficient.
    """
    chunks = [
        (words.hashes(), start + words.text_of_word)
        for start, words in tokenizer.in_parts(toxic_texts)
    ]
    if not any(len(hashes) for hashes, _ in chunks):
        return known
    hashes, text_ids = map(np.concatenate, zip(*chunks))
    vocabulary, tokens = np.unique(hashes, return_inverse=True)

    def count_distinct_per_word(
        word_ids: np.ndarray, context_ids: np.ndarray
    ) -> np.ndarray:
        pairs = np.sort(word_ids << 32 | context_ids)
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] >> 32, minlength=len(vocabulary)
        )

    clean_doc_freq = np.zeros(len(vocabulary))
    for _, words in tokenizer.in_parts(clean_texts):
        hashes = words.hashes()
        vocab_idx = np.searchsorted(vocabulary, hashes)
        in_vocab = vocabulary.take(vocab_idx, mode="clip") == hashes
        clean_doc_freq += count_distinct_per_word(
            vocab_idx[in_vocab], words.text_of_word[in_vocab]
        )

    is_selected = np.isin(vocabulary, known)
    contexts = (text_ids, np.roll(tokens, 1), np.roll(tokens, -1))
    for _ in range(_PASSES):
        is_uncovered = ~np.isin(
            np.arange(len(toxic_texts)), text_ids[is_selected[tokens]]
        )
        token_mask = is_uncovered[text_ids]
        support = np.min(
            [
                count_distinct_per_word(tokens[token_mask], ids[token_mask])
                for ids in contexts
            ],
            0,
        )
        base_rate = (is_uncovered.sum() + 1) / (
            is_uncovered.sum() + len(clean_texts) + 2
        )
        log_likelihood_ratio = support * np.log(_TOXIC_GIVEN_WORD / base_rate)
        log_likelihood_ratio += clean_doc_freq * np.log(
            (1 - _TOXIC_GIVEN_WORD) / (1 - base_rate)
        )
        is_selected |= (support > 1) & (
            log_likelihood_ratio > -np.log(_TOXIC_WORD_ODDS)
        )
    return np.union1d(known, vocabulary[is_selected])
