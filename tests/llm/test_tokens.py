"""Tests for tokenization, the token store and sequence packing, using full-text tokenization as the reference."""

import io
import math
import random
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    token_ids,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillmark.llm.dac import DacReader, write_dac
from tillmark.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tillmark.llm.token_store import (
    open_token_file,
    read_index,
    read_token_store,
    write_token_store,
)
from tillmark.llm.tokens import Encoder, resolve_tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"aZsΣİ'.,=<|> \t\x0b\x1c\x85 ̸́1", "'ll", "<|endoftext|>"]
)


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(resolve_tokenizer_path(name)).read_text())


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        *(prose(rng, int(rng.lognormvariate(3, 1))) for _ in range(600)),
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=15)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3)).map("".join), min_size=30
    )
)
def test_encoder_matches_full_text_tokenization(name, texts):
    ids, offsets = encoder(name).encode(pa.array([*EDGE_CASE_TEXTS, *texts]))
    assert [
        [*doc_tokens, 1] for doc_tokens in np.split(ids, offsets[1:-1])
    ] == token_ids([*EDGE_CASE_TEXTS, *texts], name)
    assert encoder(name).by_word == (name == WORDS)


@pytest.mark.parametrize(
    ("symbols", "count"), [(1, 1), (256, 512), (300, 1_024), (70_000, 150_001)]
)
def test_dac_supports_random_access_and_range_reads(symbols, count):
    rng, file = np.random.default_rng(0), io.BytesIO()
    ids = rng.permutation(np.arange(count) % symbols).astype(np.uint32) * 3
    write_dac(file, np.array([7]), np.array([count]), ids)
    reader = DacReader(file)
    assert np.array_equal(reader.tokens(0, len(reader)), ids)
    for start in [0, count - 1, *rng.integers(0, count, 200)]:
        stop = min(count, start + 700)
        assert reader[start] == ids[start]
        assert np.array_equal(reader.tokens(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader[count]


def test_dac_compresses_ids_and_reads_few_bytes_per_lookup():
    class CountingBytesIO(io.BytesIO):
        taken = 0

        def read(self, size):
            self.taken += size
            return super().read(size)

    ids = (np.random.default_rng(0).zipf(1.2, 500_000) % 50_000).astype(np.uint32)
    file = CountingBytesIO()
    write_dac(file, np.array([0]), np.array([len(ids)]), ids)
    reader, file.taken = DacReader(file), 0
    assert reader[ids.argmax()] == ids.max()
    assert file.taken <= 70
    assert len(file.getvalue()) < 1.7 * len(ids)


def test_token_store_round_trips_in_doc_id_order(spark, texts, tmp_path, large_tables):
    rows = [(3 * i - 50, text) for i, text in enumerate(texts)] + [
        (10**12, "a"),
        (10**12, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows[::-1], (None, "no id")]))
    write_token_store(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        end_id=1,
        tokens_per_file=3_000,
    )
    (tmp_path / "tokens-00000000-000000-left-by-a-lost-task.dac").write_bytes(
        b"cut off"
    )

    ids_by_doc = token_ids(text for _, text in rows)
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            accumulate(map(len, ids_by_doc), initial=0),
            map(len, ids_by_doc),
            ids_by_doc,
        )
    )
    assert [
        (*row, decode_token_ids(content))
        for *row, content in collect_sorted_rows(read_token_store(spark, str(tmp_path)))
    ] == expected

    index_entries = read_index(spark, str(tmp_path)).collect()
    all_tokens = [token for doc_tokens in ids_by_doc for token in doc_tokens]
    assert len(index_entries) > 8
    for entry in index_entries:
        with open_token_file(str(tmp_path / entry.file)) as reader:
            assert (
                reader[entry.tokens // 2] == all_tokens[entry.start + entry.tokens // 2]
            )
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), resolve_tokenizer_path(WORDS), end_id=1)


def test_token_store_handles_empty_table(spark, tmp_path):
    write_token_store(
        documents(spark, []),
        str(tmp_path / "a store"),
        resolve_tokenizer_path(WORDS),
        end_id=1,
    )
    assert read_token_store(spark, str(tmp_path / "a store")).count() == 0


def test_packer_minimizes_sum_of_squares_at_each_placement():
    def sum_of_squares(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    rng, packer, gaps = random.Random(0), SumOfSquaresPacker(20), [20]
    for _ in range(400):
        size = rng.randint(1, 20)
        min_cost = min(
            sum_of_squares([*gaps[:n], gap - size, *gaps[n + 1 :]])
            for n, gap in enumerate(gaps)
            if gap >= size
        )
        sequence_id, offset = packer.place(size)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= size
        assert sum_of_squares(gaps) == min_cost
        gaps += [20] * (gaps[-1] < 20)


def test_packs_each_piece_once_contiguously_with_low_waste(spark, texts):
    rows = [
        *enumerate(texts),
        (20, texts[20]),
        (None, "no id"),
        (-1, "a " * 255),
        (-2, "a " * 256),
    ]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(WORDS),
        capacity=256,
        end_id=1,
    )
    packed_df = pack_pieces(pieces, capacity=256, pieces_per_pool=400)
    expected = Counter(
        (doc_id, start // 256, start, tuple(ids[start : start + 256]))
        for (doc_id, _), ids in zip(
            rows, token_ids(text for _, text in rows), strict=True
        )
        for start in range(0, len(ids), 256)
    )
    packed_rows = packed_df.collect()
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, tuple(decode_token_ids(row.ids)))
            for row in packed_rows
        )
        == expected
    )

    sequences = {
        row.sequence_id: decode_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length]
        == decode_token_ids(row.ids)
        for row in packed_rows
    )
    total_tokens = sum(row.length for row in packed_rows)
    assert sum(map(len, sequences.values())) == total_tokens
    assert max(map(len, sequences.values())) <= 256
    assert len(sequences) <= math.ceil(total_tokens / 256) + 3


def test_packing_handles_empty_table(spark):
    pieces = tokenize_into_pieces(
        documents(spark, []), resolve_tokenizer_path(WORDS), capacity=8, end_id=1
    )
    assert pack_pieces(pieces, capacity=8).count() == 0
