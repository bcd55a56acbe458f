import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm import queries
from eventlens.llm.segments import Segmenter
from eventlens.llm.substring_dedup import remove_repeated_substrings
from eventlens.llm.suffixes import adjacent_lcp_lengths, sort_suffixes
from eventlens.operators.skew import SAMPLE_EVERY
from tests.helpers import assert_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_document_rows,
)


def brute_force(rows: list[tuple], window: int = 200) -> list[tuple]:
    """Remove repeated substrings and return ``(doc_id, n_bytes, span starts, span ends, remaining)`` per row."""
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[pos : pos + window]
        for text in texts
        for pos in range(len(text) - window + 1)
    )
    result = []
    for row, text in zip(rows, texts, strict=True):
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"x" * window
        spans = list(re.finditer(b"x+", duplicate_mask))
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        result.append(
            (
                row[0],
                len(text),
                [span.start() for span in spans],
                [span.end() for span in spans],
                remaining,
            )
        )
    return result


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int = 200, **options
) -> None:
    result = remove_repeated_substrings(
        documents(spark, rows), min_bytes=window, **options
    )
    assert_rows(
        result.select("doc_id", "n_bytes", "spans.start", "spans.end", "remaining"),
        brute_force(rows, window),
    )


@pytest.mark.background
def test_query_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(starts),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, starts, _, remaining in brute_force(
            read_document_rows(data_dir)
        )
    ]
    assert_rows(queries.suffix_array_dedup(spark, str(data_dir)), expected)


@pytest.mark.background
def test_edge_case_rows_overlaps_and_min_length_boundary(spark):
    passage, other, split_text = (
        generate_text(seed, 60)[:200] for seed in (20, 21, 22)
    )
    texts = [
        f"1{passage}2",
        f"3{passage}4",
        f"5{other[1:]}6",
        f"7{other[1:]}8",
        "z" * 200,
        "y" * 201,
        "xw" * 101,
    ]
    texts += [
        split_text[:100],
        split_text[101:],
        f"{split_text[:100]}\n{split_text[101:]}",
        f"é{other[::-1]}é",
        f"©{other[::-1]}è",
    ]
    assert_matches_brute_force(spark, [*edge_case_rows(), *enumerate(texts, 20)])


@pytest.mark.background
def test_skewed_keys_are_resegmented_down_to_single_windows(spark):
    spark.conf.set(SAMPLE_EVERY, "1")
    passage = generate_text(1, 50)
    rows = [
        (
            n,
            generate_text(n, n % 40, "ab")
            + passage[n % 3 :]
            + generate_text(n // 2, 30, "ab"),
        )
        for n in range(90)
    ]
    assert_matches_brute_force(
        spark, [*rows, *[(n, "ab" * n) for n in range(100, 130)]], shard_bytes=1000
    )


@pytest.mark.background
def test_short_windows_over_two_letter_alphabet(spark):
    rng = random.Random(3)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(100)]
    assert_matches_brute_force(spark, rows, window=16, shard_bytes=400)


@pytest.mark.background
def test_empty_input_produces_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 97, 255]), st.booleans()),
        min_size=1,
        max_size=80,
    ),
    st.integers(1, 90),
)
def test_two_stage_suffix_sort_matches_naive_sort(flagged_bytes, depth):
    text = bytes(byte for byte, _ in flagged_bytes)
    data = np.frombuffer(text, np.uint8)
    mask = np.array([flag for _, flag in flagged_bytes])
    suffix_array = sort_suffixes(data, mask, depth)
    assert sorted(suffix_array) == np.flatnonzero(mask).tolist()
    prefixes = [text[pos : pos + depth].ljust(depth, b"\0") for pos in suffix_array]
    assert prefixes == sorted(prefixes)


def test_lcp_lengths_of_adjacent_suffixes():
    data = np.frombuffer(b"banana$$$", np.uint8)
    suffix_array = sort_suffixes(data, np.arange(9) < 6, depth=4)
    assert (
        suffix_array.tolist(),
        adjacent_lcp_lengths(data, suffix_array, 4).tolist(),
    ) == ([5, 3, 1, 0, 4, 2], [1, 3, 0, 0, 2])


@pytest.mark.parametrize("stride", [None, 29, 5, 1])
def test_equal_windows_share_a_key_and_each_window_is_in_one_segment(stride):
    passage = generate_text(1, 90)
    texts = [
        (generate_text(n, 900 * (n % 4)) + passage + "ab" * 20 * n).encode()
        for n in range(12)
    ] + [b"", b"short"]
    keys_by_window, positions = defaultdict(set), []
    for row, start, length, key, _ in zip(
        *Segmenter(200, stride).cut(pa.array(texts)), strict=True
    ):
        for pos in range(start, start + length - 199):
            keys_by_window[texts[row][pos : pos + 200]].add(key)
            positions.append((row, pos))
    assert positions == [
        (row, pos) for row, text in enumerate(texts) for pos in range(len(text) - 199)
    ]
    assert all(len(keys) == 1 for keys in keys_by_window.values())
