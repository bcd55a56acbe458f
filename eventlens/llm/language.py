"""Language identification for texts that may be multilingual.

Each language is modelled as a distribution over hashed character n-grams, counted in Spark over all labelled
texts. A text is split into spans of a few words, and expectation-maximisation estimates the share of spans in
each language (based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents", 2014).
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from eventlens.llm.batches import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    TextBatch,
    sizes_to_offsets,
    expand_sizes,
    list_array,
    per_text,
    split_by_size,
    slice_batches,
    segment_sum,
)
from eventlens.llm.documents import text_or_empty
from eventlens.llm.mixtures import Spans, select_mixture

UNDETERMINED = "und"

NGRAM_ORDERS = (2, 4)
SPAN_WORDS = 4

# The model is capped at 2**24 four-byte entries. Above 64 languages, each language gets fewer hash buckets.
_MODEL_BITS = 24
_MAX_BUCKET_BITS = 18

# Weight of the uniform distribution mixed into each language to smooth unseen n-grams.
_UNSEEN_SMOOTHING = 0.01

# Cap, in nats, on one span's evidence against a language, so that a name or a code cannot dominate the result.
_MAX_EVIDENCE = 12.0

_RESULT_TYPE = "STRUCT<lang_pred: STRING, score: DOUBLE, languages: ARRAY<STRUCT<lang: STRING, share: DOUBLE>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of the n-gram buckets, with one row per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from n-gram counts of ``text`` per ``lang``. Rows without a language or letters add no counts.

    Counts are pre-aggregated per task and summed in Spark, so only the bounded-size model is collected to the driver.
    """
    labelled_docs = docs.filter(col("lang").isNotNull())
    labelled_docs = labelled_docs.select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    n_languages = labelled_docs.select("lang").distinct().count()
    bucket_bits = min(_MODEL_BITS - (n_languages - 1).bit_length(), _MAX_BUCKET_BITS)
    if bucket_bits < 8:
        raise ValueError(f"lang has {n_languages} values, too many to be languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(1 << bucket_bits, np.int64))
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique().to_pylist():
                for buckets in _NormalizedTexts(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ).ngram_buckets(bucket_bits):
                    counts_by_lang[lang] += np.bincount(
                        buckets, minlength=1 << bucket_bits
                    )
        for lang, counts in counts_by_lang.items():
            nonzero_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )

    partial_counts = labelled_docs.mapInArrow(
        count_ngrams, "lang STRING, bucket BIGINT, n BIGINT"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), 1 << bucket_bits))
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["n"].to_numpy()
    probabilities = (1 - _UNSEEN_SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _UNSEEN_SMOOTHING / (1 << bucket_bits)
    return LanguageModel(
        tuple(languages.to_pylist()), np.log(probabilities).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 8.0
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, languages)`` for each row of ``docs``, predicted from its text only.

    ``languages`` lists the selected ``(lang, share)`` pairs by descending share, then by name; ``lang_pred`` and
    ``score`` come from the first entry. An additional language is selected only if it raises the log-likelihood
    by more than ``penalty``.

    Text that is null or has no letters gets ``und``, a score of 0 and no languages, as does every text if the
    model is empty. Long texts are not truncated. Null ids and duplicate rows are processed as usual, and empty
    input produces empty output. No shuffle is required.
    """
    languages = model.languages
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    # The memory needed for a slice's likelihoods grows linearly with the number of languages.
    max_slice_bytes = SLICE_BYTES * 32 // max(len(languages), 32)

    def identify_batch(texts: pa.Array) -> pa.Array:
        slices = split_by_size(pc.binary_length(texts).to_numpy(), max_slice_bytes)
        return pa.concat_arrays(
            [
                _to_result_array(
                    _estimate_language_shares(
                        texts[rows], broadcast_model.value, penalty
                    ),
                    languages,
                )
                for rows in slices
            ]
        )

    prediction = per_text(identify_batch, _RESULT_TYPE)(text_or_empty())
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


class _NormalizedTexts:
    """Texts encoded as code points of lowercase letters and combining marks, with a single zero after each word."""

    def __init__(self, texts: pa.Array):
        self.batch = TextBatch(texts)
        codes = self.batch.map_characters(self._code, np.uint32)
        keep_mask = codes != 0
        keep_mask[1:] |= codes[:-1] != 0
        self.codes = codes[keep_mask]
        self.edges = sizes_to_offsets(
            segment_sum(keep_mask, self.batch.character_edges)
        )

    @staticmethod
    def _code(character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else 0
        )

    def ngram_buckets(self, bucket_bits: int) -> Iterator[np.ndarray]:
        """For each order, yield the hash bucket of the n-gram ending at each position. N-grams never cross words."""
        codes = self.codes.astype(np.uint64)
        continues_word = self.codes[:-1] != 0
        hashes = np.zeros_like(codes)
        for order in range(1, max(NGRAM_ORDERS) + 1):
            hash_inputs = codes + np.uint64(order << 32)
            hash_inputs[1:] += hashes[:-1] * continues_word
            hashes = hash_inputs * GOLDEN_GAMMA
            if order in NGRAM_ORDERS:
                yield (hashes >> np.uint64(64 - bucket_bits)).view(np.int64)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each span in ``codes`` and the number of spans per text."""
        word_starts = np.concatenate([[0], np.flatnonzero(self.codes == 0) + 1])
        word_offsets = np.searchsorted(word_starts, self.edges)
        span_counts = -(-np.diff(word_offsets) // SPAN_WORDS)
        text_idx, span_idx = expand_sizes(span_counts)
        return word_starts[word_offsets[text_idx] + span_idx * SPAN_WORDS], span_counts

    def has_letter(self) -> np.ndarray:
        return (
            segment_sum(
                self.batch.map_characters(str.isalpha, bool), self.batch.character_edges
            )
            > 0
        )


def _estimate_language_shares(
    texts: pa.Array, log_probabilities: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate language shares, with one row per text. A row is all zeros if the language is undetermined."""
    n_languages, n_buckets = log_probabilities.shape
    shares = np.zeros((len(texts), n_languages))
    normalized = _NormalizedTexts(texts)
    span_starts, span_counts = normalized.spans()
    if n_languages and len(span_starts):
        log_likelihoods = np.zeros((n_languages, len(span_starts)))
        for buckets in normalized.ngram_buckets(n_buckets.bit_length() - 1):
            log_likelihoods += [
                np.add.reduceat(lang_log_probs.take(buckets), span_starts)
                for lang_log_probs in log_probabilities
            ]
        # Rescale because overlapping n-grams count each character sum(NGRAM_ORDERS) times.
        log_likelihoods = (log_likelihoods - log_likelihoods.max(axis=0)) / sum(
            NGRAM_ORDERS
        )
        spans = Spans(
            np.exp(np.maximum(log_likelihoods, -_MAX_EVIDENCE)),
            span_counts[span_counts > 0],
        )
        shares[span_counts > 0] = select_mixture(spans, penalty).T
    return shares * normalized.has_letter()[:, None]


def _to_result_array(shares: np.ndarray, languages: tuple[str, ...]) -> pa.StructArray:
    labels = pa.array([UNDETERMINED, *languages])
    shares = np.column_stack([np.zeros(len(shares)), shares.round(6)])
    order = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, order, axis=1)
    is_present = sorted_shares > 0
    mixture = pa.StructArray.from_arrays(
        [labels.take(order[is_present]), sorted_shares[is_present]], ["lang", "share"]
    )
    columns = [
        labels.take(order[:, 0]),
        sorted_shares[:, 0],
        list_array(sizes_to_offsets(is_present.sum(axis=1)), mixture),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])
