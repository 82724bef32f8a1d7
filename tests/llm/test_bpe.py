import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from touchcredit.llm import queries
from touchcredit.llm.bpe import SPLIT_PATTERN, BytePairCodec
from touchcredit.sources.inputs import create_small_dataframe


def get_rank_file_path(name=queries.RANK_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    fragments = [
        *"aab  \n\t\r'sé漢😀0-=.\x00\x1c\x85\u00a0\u2028\u0301",
        "'ll",
        " the",
        "ing",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)
    ]
    repetitive_texts = [
        unit * count
        for unit in ("a", "ab", " ", "-", "0", "\n", "ÃÂ")
        for count in (2, 3, 5, 64, 1001)
    ]
    rows = [
        *enumerate([*random_texts, *repetitive_texts, "<|endoftext|>"]),
        *EDGE_CASE_TEXTS,
    ]
    codec = BytePairCodec.from_rank_file(get_rank_file_path(name))
    encode = load_tiktoken_encoder(get_rank_file_path(name))
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(
        codec.decode(codec.encode(make_documents_df(spark, rows))), expected
    )


def test_unknown_ids_decode_to_null(spark):
    rows = [
        (1, [64, 65]),
        (2, [64, 50_256]),
        (3, [None]),
        (4, [-1]),
        (5, None),
        (6, []),
    ]
    decoded_df = queries.load_standard_codec().decode(
        create_small_dataframe(spark, rows, "doc_id long, token_ids array<long>")
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        b"ab",
        None,
        None,
        None,
        b"",
        b"",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_input(spark, rows):
    assert_same_rows(
        queries.load_standard_codec().round_trip(make_documents_df(spark, rows)),
        [(doc_id, [], b"") for doc_id, _ in rows],
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_query_digests_match_tiktoken(spark, small):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = load_tiktoken_encoder(get_rank_file_path())
    docs = queries.read(spark, small, "documents").collect()
    expected = [
        (
            d.doc_id,
            len(ids := encode(d.text)),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(d.text),
        )
        for d in docs
    ]
    assert_same_rows(queries.token_round_trip(spark, small), expected)
