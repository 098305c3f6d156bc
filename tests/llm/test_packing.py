"""Test that packing preserves all tokens, leaves no gaps and groups similar documents."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from rollbook.llm.corpus import read_table
from rollbook.llm.hilbert import hilbert_keys
from rollbook.llm.packing import assemble_sequences, pack_documents, packed_pieces
from rollbook.llm.tokens import ID
from tests.llm.support import documents, reference_token_ids, words
from tests.support import rows_of, settings


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_sample_chunks_cover_documents_and_sequences_contiguously(spark, sample):
    texts = rows_of(read_table(spark, sample, "documents"), "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], ID) for doc_id, text in texts
    }
    position, packed_counts = 0, defaultdict(int)
    for chunk in (
        packed_pieces(spark, sample).orderBy("sequence_id", "offset").collect()
    ):
        token_ids, end = tokens_by_doc[chunk.doc_id], chunk.start + chunk.length
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 2048)
        assert chunk.offset < chunk.offset + chunk.length <= 2048
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == crc32(token_ids[chunk.start : end])
        position, packed_counts[chunk.doc_id] = position + chunk.length, end
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_cases_round_trip_regardless_of_partitioning(spark):
    texts = [
        (0, None),
        (1, ""),
        (2, "Very long. " * 20_000),
        (3, "twice"),
        (3, "twice"),
    ]
    texts += [
        (doc_id, "A copy that ties with all the others.") for doc_id in range(4, 100)
    ]
    docs_df = documents(spark, [*texts, (None, "no id")])
    chunks_df = pack_documents(docs_df, sequence_length=100)
    with settings(spark, {"shuffle.partitions": 1}):
        assert rows_of(
            pack_documents(docs_df.coalesce(1), sequence_length=100)
        ) == rows_of(chunks_df)

    curve_keys = dict(rows_of(chunks_df, "doc_id", "curve_key"))
    sorted_texts = sorted(texts, key=lambda row: curve_keys[row[0]])
    expected = [
        token for _, text in sorted_texts for token in [*reference_token_ids(text), 1]
    ]
    sequences = rows_of(assemble_sequences(chunks_df, pad_id=7, sequence_length=100))
    actual = np.frombuffer(b"".join(ids for *_, ids in sequences), ID)
    assert actual.tolist() == expected + [7] * (-len(expected) % 100)


def test_power_of_two_length_sequence_is_not_padded(spark):
    chunks_df = pack_documents(documents(spark, [(0, "a b c")]))
    assert [
        len(row.ids) for row in assemble_sequences(chunks_df, pad_id=7).collect()
    ] == [16]


def test_adjacent_documents_mostly_share_a_topic(spark):
    rng = Random(0)
    topics = [words(rng, 30) for _ in range(8)]
    texts = [(n, " ".join(rng.choices(topics[n % 8], k=200))) for n in range(240)]
    sorted_chunks = rows_of(
        pack_documents(documents(spark, texts)), "sequence_id", "offset", "doc_id"
    )
    ordered_doc_ids = dict.fromkeys(doc_id for *_, doc_id in sorted_chunks)
    assert (
        np.mean([left % 8 == right % 8 for left, right in pairwise(ordered_doc_ids)])
        > 0.85
    )


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []
