import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stressledger.llm.fingerprints import (
    fingerprint_texts,
    estimate_jaccard_similarity,
    parse_phrase_levels,
    with_fingerprints,
    with_phrases,
)
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    replace_random_words,
)

bytes_strategy = st.binary(max_size=200) | st.text("ab", max_size=200).map(str.encode)


@given(st.lists(bytes_strategy, min_size=1, max_size=6))
@settings(max_examples=200, deadline=None, derandomize=True)
def test_fingerprint_is_independent_of_other_texts_in_batch(batch):
    fingerprints = fingerprint_texts(batch)
    assert fingerprints == [fingerprint_texts([text])[0] for text in batch]
    assert len(set(fingerprints)) == len(set(batch))


def test_blocks_at_each_level_span_two_to_twelve_runs():
    levels = list(parse_phrase_levels([generate_text(1, 3_000).encode()]))
    for runs, blocks in zip(levels[::2], levels[1::2]):
        assert (runs.names[1:] != runs.names[:-1]).all()
        sizes = np.diff(
            np.searchsorted(runs.starts, blocks.starts), append=len(runs.starts)
        )
        assert 2 <= sizes.min() and sizes.max() <= 12


def test_substring_keeps_most_phrase_hashes_per_level_at_any_offset():
    passage = generate_text(1, 2_000).encode()
    for offset in (1, 2, 3, 17, 1_000):
        shifted = generate_text(2, 400).encode()[:offset] + passage + b"and so on"
        for passage_level, shifted_level in zip(
            parse_phrase_levels([passage]), parse_phrase_levels([shifted])
        ):
            assert (
                np.count_nonzero(~np.isin(passage_level.names, shifted_level.names))
                <= 12
            )


def test_estimated_similarity_decreases_as_texts_diverge(spark):
    text = generate_text(1, 800)
    half_replaced = text[: len(text) // 2] + generate_text(2, 400)
    pairs = [
        (text, other)
        for other in (
            text,
            replace_random_words(text, 5, 1),
            half_replaced,
            generate_text(3, 800),
        )
    ]
    df = create_local_dataframe(
        spark, [*pairs, ("", None), ("a", "b")], "a string, b string"
    )
    fingerprinted_df = with_fingerprints(df, {"a": "a", "b": "b"})
    identical, near_duplicate, half_overlap, unrelated, empty, single_char = (
        value
        for (value,) in fingerprinted_df.select(
            estimate_jaccard_similarity(col("a"), col("b"))
        ).collect()
    )
    assert (identical, empty, single_char) == (1, 1, 0)
    assert near_duplicate > 0.75 and 0.2 < half_overlap < 0.5 and unrelated < 0.1


def test_with_fingerprints_handles_edge_case_rows(spark):
    docs = [(*doc, 0) for doc in make_edge_case_documents()]
    df = create_local_dataframe(
        spark, docs, "doc_id long, text string, fingerprint int"
    )
    expected = [
        (doc_id, text, *fingerprint_texts([(text or "").encode()]))
        for doc_id, text, _ in docs
    ]
    assert with_fingerprints(df).collect() == expected


def test_shared_phrase_hashes_map_to_identical_substrings(spark):
    docs = [
        (generate_text(seed, 50 * seed) + generate_text(9, 300),) for seed in (1, 2)
    ] + [(None,)]
    first, second, null_row = with_phrases(
        create_local_dataframe(spark, docs, "text string")
    ).collect()
    substrings_by_hash = [
        {
            phrase.name: row.text.encode()[phrase.start : phrase.start + phrase.length]
            for phrase in row.phrases
        }
        for row in (first, second)
    ]
    shared_hashes = substrings_by_hash[0].keys() & substrings_by_hash[1].keys()
    assert shared_hashes and all(
        substrings_by_hash[0][h] == substrings_by_hash[1][h] for h in shared_hashes
    )
    assert null_row.phrases == []
