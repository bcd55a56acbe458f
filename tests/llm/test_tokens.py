import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from eventlens.llm import queries, tokens
from eventlens.llm.token_files import TokenFile, read_token_files, write_token_files
from eventlens.llm.tokens import Encoder, Vocabulary
from tests.helpers import assert_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    read_document_rows,
)


def reference_token_ids(
    texts: list[str | None], vocabulary: Vocabulary
) -> list[list[int]]:
    encodings = Tokenizer.from_file(vocabulary.path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def byte_vocabulary(end_id: int, by_word: bool = False) -> Vocabulary:
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id, by_word
    )


@pytest.mark.background
def test_query_matches_reference_tokenizer(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = sorted(read_document_rows(data_dir))
    encoded = reference_token_ids([row[1] for row in rows], queries.word_vocabulary(2))
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), zlib.crc32(as_bytes(ids)))
        for row, ids, start in zip(rows, encoded, starts)
    ]
    assert_rows(queries.token_file_output(spark, str(data_dir)), expected)


@pytest.mark.background
@pytest.mark.parametrize("kind", ["words in 16 bits", "bytes in 32 bits"])
def test_edge_case_rows_round_trip_through_multiple_files(spark, tmp_path, kind):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    vocabulary = (
        queries.word_vocabulary(2)
        if kind.startswith("words")
        else byte_vocabulary(70_000)
    )
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        documents(spark, edge_case_rows()),
        output_dir,
        vocabulary,
        sequence_length=50,
        batch_tokens=999,
    )
    assert manifest.count() > 1
    # Simulate an orphan file from a failed attempt. It is not in the manifest, so it must be ignored.
    (tmp_path / "token files" / "tokens-000000-lost.arrow").write_bytes(b"ARROW1")

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    encoded = reference_token_ids([row[1] for row in edge_case_rows()], vocabulary)
    assert_rows(
        pa.table(
            {
                "doc_id": [row.doc_id for row in actual],
                "ids": [row.ids for row in actual],
            }
        ),
        [
            (row[0], as_bytes(ids))
            for row, ids in zip(edge_case_rows(), encoded, strict=True)
        ],
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in edge_case_rows()), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )


@pytest.mark.background
def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    texts = [generate_text(n, 30 * n) for n in range(9)]
    vocabulary = queries.word_vocabulary(2)
    docs = documents(spark, enumerate(texts))
    [shard] = write_token_files(
        docs, str(tmp_path), vocabulary, sequence_length=64, batch_tokens=256
    ).collect()
    token_stream = [
        token for ids in reference_token_ids(texts, vocabulary) for token in ids
    ]
    with TokenFile(str(tmp_path / shard.file)) as file:
        assert len(file) == -(-len(token_stream) // 64)
        for index in reversed(range(len(file))):
            ids, mask = file.sequence(index)
            unpadded_ids = token_stream[64 * index : 64 * index + 64]
            assert ids.tolist() == unpadded_ids + [0] * (64 - len(unpadded_ids))
            assert mask.to_pylist() == [pos < len(unpadded_ids) for pos in range(64)]
            assert ids.dtype == np.uint16 and np.shares_memory(
                ids, file.sequence(index)[0]
            )


@pytest.mark.background
def test_empty_input_produces_no_token_files(spark, tmp_path):
    assert write_token_files(
        documents(spark, []), str(tmp_path), queries.word_vocabulary(2)
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.arrow")
    )


def test_encoding_by_word_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        byte_vocabulary(0, by_word=True).ship(spark)


def test_word_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_KNOWN_WORDS", 50)
    vocabulary = queries.word_vocabulary(1)
    encoder = Encoder(Tokenizer.from_file(vocabulary.path).to_str(), 1, by_word=True)
    for seed in (1, 2, 1, 3, 2):
        texts = ["", generate_text(seed, 40), f" {generate_text(seed + 1, 40)}\n"]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, vocabulary)


@pytest.mark.parametrize("change", ["none", "keeps case", "adds a word"])
def test_encoding_by_word_matches_tokenizer_on_edge_cases(tmp_path, change):
    tokenizer = Tokenizer.from_file(queries.word_vocabulary(1).path)
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    if change == "adds a word":
        tokenizer.add_special_tokens(["USER:"])
    tokenizer.save(str(tmp_path / "changed.json"))
    encoder = Encoder(tokenizer.to_str(), 1, by_word=True)
    rng = random.Random(0)
    common_chars = [*"abTJéÄßΣ中", *".,!?;:", " ", " ", "\n"]
    edge_cases = [
        "İ",
        "\u030c",
        "\ua7cb",
        "\xa0",
        "'s",
        "'",
        "7",
        "-",
        "USER:",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    text_batches = [
        ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
        for fragments in (common_chars, common_chars + edge_cases, ["\n"], [""])
    ]
    for texts in (
        *text_batches,
        [f"A{chr(codepoint)}, {chr(codepoint)}B!" for codepoint in range(0x1000)],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = reference_token_ids(
            texts, Vocabulary(str(tmp_path / "changed.json"), 1)
        )
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
