import os
import random
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.errors import InputError
from tablewright.llm import byte_bpe
from tablewright.llm.queries import token_id_digests
from tablewright.operators.frames import inline_table
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import to_multiset, get_physical_plan, read_rows


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab 's\n\t1.=-é"), max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library_encode, texts):
    ids = tokenizer.encode(texts)

    assert ids.to_pylist() == [library_encode(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_pre_token_lengths(tokenizer, library_encode):
    rng = random.Random(1)
    sizes = [*range(1, 70), 127, 128, 129, 255, 256, 257, 20_000]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for size in sizes
        for alphabet in ("a", "=-", "etaoin", "日本")
    ]

    assert tokenizer.encode(texts).to_pylist() == [
        library_encode(text) for text in texts
    ]


def test_encoding_matches_tiktoken_with_alternate_vocabulary():
    ranks = byte_bpe.read_ranks(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    )
    reference = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = EDGE_CASE_TEXTS[1:]

    assert byte_bpe.Tokenizer(ranks).encode(texts).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, library_encode):
    texts = [*EDGE_CASE_TEXTS, "word", generate_random_text(1, 450_000)]
    input_df = inline_table(
        spark,
        [(None, text, "old", "kept") for text in texts],
        "id int, text string, n_tokens string, _fields string",
    )
    result_df = byte_bpe.decode_ids(
        byte_bpe.encode_texts(input_df, tokenizer), tokenizer
    )
    actual = result_df.collect()

    assert "Exchange" not in get_physical_plan(result_df)
    assert [row.token_ids for row in actual] == [
        library_encode(text or "") for text in texts
    ]
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]
    assert all(
        row.n_tokens == len(row.token_ids) and row["_fields"] == "kept"
        for row in actual
    )


def test_unknown_ids_decode_to_null(spark, tokenizer):
    token_id_lists = [None, [], [50_256], [-1], [64, None], [64, 65]]
    decoded_df = byte_bpe.decode_ids(
        inline_table(spark, zip(token_id_lists), "token_ids array<int>"), tokenizer
    )

    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        None,
        None,
        None,
        b"ab",
    ]


def test_empty_table(spark, tokenizer):
    assert byte_bpe.encode_and_decode(documents(spark, []), tokenizer).collect() == []


def test_missing_rank_file_error_includes_filename(tmp_path):
    with pytest.raises(InputError, match="absent.tiktoken"):
        byte_bpe.load_tokenizer(str(tmp_path / "absent.tiktoken"))


def test_sample_document_digests_match_reference(spark, sample_dir, library_encode):
    def build_expected_row(row):
        ids = library_encode(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row["text"])
        )
        return row["doc_id"], len(ids), *digests

    assert to_multiset(token_id_digests(spark, sample_dir)) == to_multiset(
        map(build_expected_row, read_rows(sample_dir, "documents"))
    )
