import json
import os
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stressledger.llm import bpe, jobs
from stressledger.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    write_corpus,
)

TEXT_FRAGMENTS = [
    *"abAB'sltdre .,!12\n\t\x1c\x85\xa0 éİΣσßǅ²½一한😀̣́Å",
    "'ll",
    "the",
    "aaaa",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
]
text_strategy = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(max_codepoint=0x52F)
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def family(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return (
        bpe.BytePairTokenizer(path),
        bpe.NativeBytePairTokenizer(path),
        Tokenizer.from_file(path),
    )


@given(text_strategy)
@settings(max_examples=500, deadline=None, derandomize=True)
def test_encode_and_decode_match_tokenizers_library(family, text):
    python_bpe, native_bpe, reference = family
    ids = reference.encode(text, add_special_tokens=False).ids
    assert python_bpe.encode(text).tolist() == native_bpe.encode(text).tolist() == ids
    decoded = python_bpe.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [reference.decode(ids, skip_special_tokens=False)]


def test_ids_match_tokenizers_library_across_unicode_versions(family):
    python_bpe, _, reference = family
    code_points = [
        *range(0x1AB0, 0x1B00),
        *range(0x1DC0, 0x1E00),
        *range(0x10000, 0x34000, 41),
    ]
    text = "".join(f"A{chr(cp)}\u0323b {chr(cp)}{' ' * (cp % 4)}" for cp in code_points)
    text = f"{generate_text(1, 100)} {text} {generate_text(2, 100)}"
    assert (
        python_bpe.encode(text).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_merge_symbols_skips_stale_pairs():
    a, b, c, bc, ab, aa = range(6)
    ranks = [{b: 1 << 32, a: 2 << 32}, {c: 0}, {}, {}, {}, {}, {}]
    assert bpe.merge_symbols([a, b, c], ranks, [bc, ab, aa]) == [a, bc]
    assert bpe.merge_symbols([a, a, a], ranks, [bc, ab, aa]) == [aa, a]


def test_word_cache_eviction_does_not_change_ids(vocabulary, tokenizer, monkeypatch):
    expected = tokenizer.encode(generate_text(1, 2_000)).tolist()
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 10)
    assert (
        bpe.BytePairTokenizer(vocabulary).encode(generate_text(1, 2_000)).tolist()
        == expected
    )


def test_rejects_vocabulary_with_unsupported_normalizer(vocabulary, tmp_path):
    spec = json.loads(Path(vocabulary).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.BytePairTokenizer(str(tmp_path / "other.json"))


def test_token_round_trip_hashes_sample_and_edge_case_documents(
    spark, sample_dir, library_tokenizer, tmp_path
):
    def build_expected_row(doc_id, text):
        ids = library_tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = library_tokenizer.decode(ids, skip_special_tokens=False)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        return doc_id, len(ids), *digests

    docs = make_edge_case_documents() + read_table_rows(
        sample_dir, "documents", "doc_id", "text"
    )
    actual = jobs.token_round_trip(
        spark, write_corpus(tmp_path, documents=docs)
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(*doc) for doc in docs
    )


def test_encode_and_decode_overwrite_existing_output_columns(spark, tokenizer):
    df = create_local_dataframe(
        spark, [("Hi there", 1, 2)], "text string, ids int, decoded int"
    )
    (row,) = bpe.decode_ids(bpe.encode_texts(df, tokenizer), tokenizer).collect()
    assert row == (
        "Hi there",
        tokenizer.encode("Hi there").tolist(),
        "hi</w> there</w>",
    )


def test_null_arrays_and_unknown_ids_decode_to_empty_strings(spark, tokenizer):
    df = create_local_dataframe(
        spark, [(None,), ([0, None, 10**6, -1, 1],), ([],)], "ids array<int>"
    )
    assert [row.decoded for row in bpe.decode_ids(df, tokenizer).collect()] == [
        "",
        '! "',
        "",
    ]
