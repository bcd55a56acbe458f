"""Tokenize texts inside Spark tasks.

In DataFrames, token ids are stored as one binary value of little-endian unsigned 32-bit integers. Spark
transfers it as raw bytes, and ``numpy.frombuffer(ids, "<u4")`` reads it without copying.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eventlens.llm.batches import sizes_to_offsets, list_array

ID_TYPE = np.dtype("<u4")

# Target bytes of text per encoder call.
ENCODED_BYTES = 8 << 20

_MOST_KNOWN_WORDS = 1_500_000
_TEXTS_PER_CALL = 128
_PUNCTUATION = ".,!?;:"
_PROBE = "It's  a test,\tof 12 Words -\n\nnaïve Ones. Why?! So: yes; no... "

# Letters from stable Unicode blocks that stay alphabetic when lowercased, so punctuation never merges with them.
_SURE_LETTERS = pa.array(
    [letter for letter in map(chr, range(0x800)) if letter.lower().isalpha()]
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition file and the EOS token id appended to each document.

    ``by_word`` declares that the tokenizer splits on whitespace and discards it. Each distinct word is then
    encoded only once per worker, which produces the same ids several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False

    def ship(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast the tokenizer definition and return a function that tasks call to get their encoder."""
        definition = Path(self.path).read_text(encoding="utf-8")
        end_id = self.end_id
        by_word = self.by_word
        if by_word and not _ignores_whitespace(Tokenizer.from_str(definition)):
            raise ValueError(
                f"{self.path} depends on white space and cannot be applied by word"
            )
        broadcast = spark.sparkContext.broadcast({"definition": definition})

        def get_encoder() -> Encoder:
            # A worker deserializes a broadcast once, so an encoder cached in it is reused by all of its tasks.
            cache = broadcast.value
            if "encoder" not in cache:
                cache["encoder"] = Encoder(cache["definition"], end_id, by_word)
            return cache["encoder"]

        return get_encoder


class Encoder:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self, definition: str, end_id: int, by_word: bool):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.largest_id = max(end_id, *vocabulary.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._encode_words = (
            (self._recall_stems if self._sees_only_stems() else self._recall)
            if by_word
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the EOS id after each text, and the offsets of the texts."""
        if self._encode_words is None:
            encoded = self._tokenize(texts)
        else:
            encoded = _encode_parts(
                pc.ascii_split_whitespace(texts.cast(pa.string())), self._encode_words
            )
        offsets = encoded.offsets.to_numpy()
        return np.insert(
            encoded.values.to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _sees_only_stems(self) -> bool:
        """Check whether the tokenizer ignores case and splits off trailing punctuation, including for added tokens."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = pa.array([*_PROBE.split(), *added_tokens])
        return self._recall_stems(words).equals(self._tokenize(words))

    def _recall_stems(self, words: pa.Array) -> pa.ListArray:
        """Encode like ``_recall``, but normalize so that "Word", "word," and "word." share the cache entry "word"."""
        return _encode_parts(_split_stems_and_punctuation(words), self._recall)

    def _recall(self, distinct: pa.Array) -> pa.ListArray:
        """Encode distinct words through the cache. A full cache keeps its earliest words, which are the most common."""
        matches = pc.index_in(self._words, distinct)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_alpha = pc.utf8_is_alpha(distinct).to_numpy(zero_copy_only=False)
        alpha_misses = np.flatnonzero((cache_indices < 0) & is_alpha)
        other_misses = np.flatnonzero((cache_indices < 0) & ~is_alpha)
        cache_indices[np.concatenate([alpha_misses, other_misses])] = len(
            self._words
        ) + np.arange(len(alpha_misses) + len(other_misses))
        alpha_misses = distinct.take(alpha_misses)
        other_misses = distinct.take(other_misses)
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                self._tokenize_joined(alpha_misses),
                self._tokenize(other_misses),
            ]
        )
        self._words = pa.concat_arrays([self._words, alpha_misses, other_misses])[
            :_MOST_KNOWN_WORDS
        ]
        self._word_ids = word_ids[:_MOST_KNOWN_WORDS]
        return word_ids.take(cache_indices)

    def _tokenize_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words in space-joined batches, which halves the tokenizer's work.

        Each word's last token has the end-of-word suffix. If no other token does, these mark the word boundaries.
        """
        if len(words) and self._ends_word.any():
            ids = np.concatenate(
                [
                    np.array(self._ids([" ".join(batch)])[0], np.uint32)
                    for batch in _iter_text_batches(words)
                ]
            )
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) == len(words):
                return list_array(np.append(0, word_ends), ids)
        return self._tokenize(words)

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = (
            pa.array(self._ids(batch), self._word_ids.type)
            for batch in _iter_text_batches(texts)
        )
        return pa.concat_arrays([self._word_ids[:0], *encoded_batches])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def id_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize the token ids between each pair of consecutive offsets as one binary value."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(ids.astype(ID_TYPE, copy=False))],
    )


def _iter_text_batches(texts: pa.Array) -> Iterator[list[str]]:
    return (
        texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
    )


def _encode_parts(
    parts: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids for each list of strings. ``encode`` receives each distinct string once."""
    dict_array = parts.values.dictionary_encode()
    encoded = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(encoded.offsets.take(parts.offsets), encoded.values)


def _split_stems_and_punctuation(words: pa.Array) -> pa.ListArray:
    """Split each word into its ASCII-lowercased letters and its trailing punctuation.

    Words that cannot be split safely are left unchanged, with an empty second part.
    """
    stems = pc.ascii_rtrim(words, _PUNCTUATION)
    is_splittable = pc.and_(
        pc.utf8_is_alpha(stems),
        pc.is_in(pc.utf8_slice_codeunits(stems, -1), _SURE_LETTERS),
    )
    words = pc.if_else(is_splittable, pc.ascii_lower(words), words)
    sizes = pc.binary_length(words).to_numpy()
    stem_sizes = pc.if_else(is_splittable, pc.binary_length(stems), sizes).to_numpy()
    offsets = sizes_to_offsets(
        np.column_stack([stem_sizes, sizes - stem_sizes]).ravel()
    ).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(offsets), words.buffers()[2]
    )
    return list_array(np.arange(0, len(offsets), 2), parts)


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    full_text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [_PROBE, *_PROBE.split()]
    )
    return full_text_ids == [
        token_id for word_ids in ids_per_word for token_id in word_ids
    ]
