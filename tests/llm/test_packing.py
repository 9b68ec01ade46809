"""Tests that packing respects token, segment and loss limits and emits each token exactly once."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from plumbline.llm import packing
from plumbline.llm.packing import (
    SequenceLimits,
    Piece,
    fill_sequences,
    pack_examples,
    assemble_sequences,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    encode_text,
    unpack_token_ids,
)
from tests.support import index_by_key


def make_examples(*shapes):
    """Build one example per (masked token count, loss token count) pair."""
    return [
        Piece(n, 0, a + b, 0, a, np.arange(a + b)) for n, (a, b) in enumerate(shapes)
    ]


def test_edge_case_rows_round_trip(odd_docs, no_docs, byte_tokenizer):
    segments = pack_examples(
        odd_docs, byte_tokenizer, 0, SequenceLimits(64, 8, 64), max_gap=0
    ).collect()
    ids_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = ids_by_doc[segment.doc_id, segment.copy_no, segment.doc_tokens]
        assert segment.start == len(ids)
        ids += unpack_token_ids(segment.ids)
        spans_by_sequence[segment.sequence_id].append((segment.offset, segment.length))
    assert Counter((key[0], *ids) for key, ids in ids_by_doc.items()) == Counter(
        (row[0], *encode_text(byte_tokenizer, row[1]), 0) for row in EDGE_CASE_ROWS
    )
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= 64 and len(lengths) <= 8
    assert pack_examples(no_docs, byte_tokenizer, 0).isEmpty()


def test_heavily_duplicated_rows_are_packed_across_tasks(
    one_row_many_times, byte_tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "COPIES_PER_TASK", 100)
    segments = pack_examples(one_row_many_times, byte_tokenizer, 0).collect()
    assert len({segment.copy_no for segment in segments}) == len(segments) == 800
    expected = [*encode_text(byte_tokenizer, "the same text"), 0]
    assert all(unpack_token_ids(segment.ids) == expected for segment in segments)
    counts_by_task = Counter(segment.sequence_id >> 32 for segment in segments)
    assert max(counts_by_task.values()) <= 400


def test_instruction_examples_are_not_split_and_prompts_are_masked(
    spark, byte_tokenizer
):
    # The questions and answers are synthetic.
    rows = [
        (n, generate_text(n, 1 + n % 12), generate_text(n + 100, 1 + n * 7 % 20), None)
        for n in range(80)
    ]
    examples_df = make_documents_df(spark, rows).withColumn("question", col("lang"))
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    segments_df = pack_examples(
        examples_df, byte_tokenizer, 0, limits, prompt="question"
    )
    segment_by_doc = index_by_key(segments_df, "doc_id")
    for doc_id, answer, question, _ in rows:
        answer_ids = [*encode_text(byte_tokenizer, answer), 0]
        assert (
            unpack_token_ids(segment_by_doc[doc_id].ids)
            == encode_text(byte_tokenizer, question) + answer_ids
        )
        assert segment_by_doc[doc_id].loss_tokens == len(answer_ids)
    sequences = assemble_sequences(segments_df).collect()
    usage = np.array(
        [
            (len(unpack_token_ids(s.ids)), len(s.lengths), sum(s.loss_tokens))
            for s in sequences
        ]
    )
    assert (usage <= limits).all()
    assert (usage.mean(axis=0) / limits).max() > 0.85


def test_selects_best_fit_for_remaining_capacity():
    # Two examples need many tokens and two many loss tokens. Longest-first would use 3 sequences.
    examples = make_examples((45, 5), (45, 5), (0, 45), (0, 45))
    sequences = fill_sequences(examples, SequenceLimits(100, 4, 50), None, 10)
    loss_tokens = [
        sorted(segment.needs[2] for segment in sequence) for sequence in sequences
    ]
    assert loss_tokens == [[5, 45], [5, 45]]


def test_splits_examples_to_fill_gaps():
    assert (
        len(
            list(
                fill_sequences(
                    make_examples(*[(0, 600)] * 100), SequenceLimits(), 8, 2048
                )
            )
        )
        == 59
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 30)), max_size=20),
    st.builds(
        SequenceLimits, st.integers(1, 20), st.integers(1, 5), st.integers(1, 20)
    ),
    st.none() | st.integers(0, 5),
    st.integers(1, 10),
)
def test_respects_limits_and_preserves_all_tokens(shapes, limits, max_gap, pool_size):
    packed_tokens = []
    for sequence in fill_sequences(make_examples(*shapes), limits, max_gap, pool_size):
        assert (np.sum([segment.needs for segment in sequence], axis=0) <= limits).all()
        for segment in sequence:
            assert segment.ids[0] == segment.start
            packed_tokens += [
                (segment.doc_id, token, i >= segment.unscored)
                for i, token in enumerate(segment.ids)
            ]
    expected = [
        (n, token, token >= a)
        for n, (a, b) in enumerate(shapes)
        for token in range(a + b)
    ]
    assert sorted(packed_tokens) == expected
