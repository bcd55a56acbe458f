"""Document-level counts for quality rules. Each measure maps a batch of texts to one number per text.

Words are delimited by ASCII whitespace and lines by ``\\n``.
"""

from collections.abc import Callable

import numpy as np
import pyarrow.compute as pc

from eventlens.llm.batches import (
    TextBatch,
    expand_sizes,
    mix64,
    segment_sum,
    window_hashes,
)
from eventlens.llm.documents import WORD_PATTERN

Measure = Callable[[TextBatch], np.ndarray]

# Characters that are common in markup, tables and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

REPEAT_WINDOW_WORDS = 3


def n_words(batch: TextBatch) -> np.ndarray:
    return np.diff(batch.word_edges)


def word_chars(batch: TextBatch) -> np.ndarray:
    """Count the code points inside words."""
    return segment_sum(batch.in_word & batch.starts_character, batch.edges)


def n_symbols(batch: TextBatch) -> np.ndarray:
    """Count occurrences of the characters in ``SYMBOLS``."""
    return segment_sum(
        np.isin(np.arange(256), list(SYMBOLS)).take(batch.data), batch.edges
    )


def n_letters(batch: TextBatch) -> np.ndarray:
    return segment_sum(batch.map_characters(str.isalpha, bool), batch.character_edges)


def n_capitals(batch: TextBatch) -> np.ndarray:
    return segment_sum(batch.map_characters(str.isupper, bool), batch.character_edges)


def n_lines(batch: TextBatch) -> np.ndarray:
    """Count non-blank lines."""
    return _count_lines(batch, WORD_PATTERN)


def n_bullet_lines(batch: TextBatch) -> np.ndarray:
    return _count_lines(batch, r"^\s*[-*•‣▪]\s")


def n_ellipsis_lines(batch: TextBatch) -> np.ndarray:
    return _count_lines(batch, r"(\.\.\.|…)\s*$")


def n_dup_lines(batch: TextBatch) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line of the same text."""
    texts = batch.texts.cast("binary").to_pylist()
    non_blank_lines = (
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in non_blank_lines], np.int64
    )


def n_repeat_words(batch: TextBatch) -> np.ndarray:
    """Count the words covered by word trigrams that repeat within a text, including first occurrences."""
    word_counts = n_words(batch)
    text_indices, word_indices = expand_sizes(word_counts)
    starts = np.flatnonzero(
        word_indices <= word_counts[text_indices] - REPEAT_WINDOW_WORDS
    )
    salts = mix64(np.arange(len(word_counts), dtype=np.uint64))
    ngram_hashes = (
        window_hashes(batch.word_hashes, REPEAT_WINDOW_WORDS)[starts]
        + salts[text_indices[starts]]
    )
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        covered[repeated_starts + offset] = True
    return segment_sum(covered, batch.word_edges)


def _count_lines(batch: TextBatch, pattern: str) -> np.ndarray:
    lines = pc.split_pattern(batch.texts, "\n")
    matches = pc.match_substring_regex(lines.values, pattern).to_numpy(
        zero_copy_only=False
    )
    return segment_sum(matches, lines.offsets.to_numpy())
