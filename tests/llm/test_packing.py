from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stressledger.llm import jobs
from stressledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from stressledger.llm.packing_plan import build_linear_groups, plan_packing
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    write_corpus,
)


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Validate (sequence, offset, length) placements and return the number of sequences.

    Sequences must be numbered from 0, have no gaps or overlaps, and fit within `capacity`.
    """
    end_offsets = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == end_offsets[sequence]
        end_offsets[sequence] += length
    assert (
        list(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values(), default=0) <= capacity
    )
    return len(end_offsets)


def iter_planned_placements(plan):
    for (
        length,
        first_rank,
        end_rank,
        first_sequence,
        per_sequence,
        first_offset,
    ) in plan:
        for rank in range(end_rank - first_rank):
            yield first_sequence + rank // per_sequence, first_offset + rank % per_sequence * length, length


def test_linear_groups_have_equal_size_and_round_up_to_max_length():
    groups = build_linear_groups({90: 1, 80: 3, 70: 1, 60: 4}, 3)
    assert {size: list(runs) for size, runs in groups.items()} == {
        90: [[90, 1], [80, 2]],
        80: [[80, 1], [70, 1], [60, 1]],
        60: [[60, 3]],
    }


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 20),
    st.floats(0, 1),
)
@settings(max_examples=200, deadline=None, derandomize=True)
def test_plan_places_each_piece_exactly_once(counts, n_groups, large_share):
    placements = list(
        iter_planned_placements(plan_packing(counts, 60, large_share, n_groups))
    )
    assert Counter(length for *_, length in placements) == counts
    validate_and_count_sequences(placements, 60)


def test_configuration_packing_beats_best_fit_on_worst_case_input():
    counts = {51: 600, 27: 600, 26: 600, 23: 1_200}
    grouped, best_fit = (
        iter_planned_placements(plan_packing(counts, 100, share, 5))
        for share in (0.2, 1)
    )
    assert (
        validate_and_count_sequences(grouped, 100),
        validate_and_count_sequences(best_fit, 100),
    ) == (900, 1_100)


def test_plan_is_compact_and_near_optimal_for_billions_of_pieces():
    rng = Random(1)
    counts = {n: int(rng.uniform(1, 2) * 10**8 * 0.999**n) for n in range(1, 4_097)}
    plan = plan_packing(counts, 4_096, 0.25, 512)
    end_sequences = (
        entry.first_sequence + (entry.end_rank - entry.first_rank) // entry.per_sequence
        for entry in plan
    )
    assert len(plan) < 30_000
    assert max(end_sequences) * 4_096 < 1.001 * sum(
        length * n for length, n in counts.items()
    )


def test_job_packs_sample_and_edge_case_documents(
    spark, sample_dir, library_tokenizer, tmp_path
):
    docs = make_edge_case_documents() + read_table_rows(
        sample_dir, "documents", "doc_id", "text"
    )
    docs += [(-n_words, "a " * n_words) for n_words in (4_094, 4_095, 4_096)]
    expected = Counter()
    for doc_id, text in docs:
        ids = np.array([*library_tokenizer.encode(text or "").ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4_096)):
            piece_ids = ids[start : start + 4_096]
            expected[
                doc_id, piece, start, len(piece_ids), crc32(piece_ids.tobytes())
            ] += 1
    actual = jobs.sequence_packing(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert Counter(row[:5] for row in actual) == expected
    n_sequences = validate_and_count_sequences(
        [(r.sequence_id, r.offset, r.length) for r in actual], 4_096
    )
    assert n_sequences <= sum(row.length for row in actual) / 4_096 + 2


def test_handles_skewed_piece_lengths(spark):
    pieces_df = spark.range(6_000).selectExpr(
        "if(id % 4 = 0, id % 99 + 1, 33) AS length"
    )
    placements = (
        pack_pieces(pieces_df, 100).select("sequence_id", "offset", "length").collect()
    )
    assert len(placements) == 6_000 and validate_and_count_sequences(placements, 100)


def test_packing_preserves_document_tokens_and_extra_columns(spark, tokenizer):
    texts = [generate_text(seed, 5 * seed) for seed in range(9)]
    schema = "text string, length string, offset string, rank string, source string"
    docs_df = create_local_dataframe(
        spark, [(text, "old", "old", "kept", "kept") for text in texts], schema
    )
    packed_df = pack_pieces(tokenize_and_split(docs_df, tokenizer, 32, 1), 32)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert sum(row.length for row in pieces) == sum(
        len(tokenizer.encode(t)) + 1 for t in texts
    )
    for row in pieces:
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        assert (row.rank, row.source) == ("kept", "kept")


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_local_dataframe(spark, [(5,), (length,)], "length int"), 10)
