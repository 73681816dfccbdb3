import os
import random

import pytest
import tiktoken

from blotter.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(rank_file):
    return tiktoken.Encoding("x", pat_str=PATTERN, mergeable_ranks=byte_bpe.parsed_ranks(rank_file), special_tokens={})


def test_pretokens_and_merges_match_the_library(rank_file, library):
    random.seed(1)
    letters = [*"'strevlmdx1 \n\t.,é\xa0漢😀\0²", "'s", "'re", "  ", "don't ", " 'll"]
    texts = ["".join(random.choices(letters, k=random.randint(0, 40))) for _ in range(5000)] + ["ab" * 5000, " " * 300]
    merger = byte_bpe.Merger(byte_bpe.parsed_ranks(rank_file))
    found = [[i for piece in pieces for i in merger[piece]] for pieces in byte_bpe.pretokens(texts)]
    assert found == [library.encode_ordinary(t) for t in texts]


def test_round_trip_of_odd_rows(table, odd_rows, rank_file, library):
    tokens = byte_bpe.encode(table(odd_rows), rank_file)
    found = sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in byte_bpe.decode(tokens, rank_file).collect()), key=str)
    assert found == sorted(((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in odd_rows), key=str)
    assert byte_bpe.encode(table([]), rank_file).count() == 0


def test_a_forgetful_merger_gives_the_same_ids(monkeypatch, rank_file, library):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_PIECES", 2)
    merger = byte_bpe.Merger(byte_bpe.parsed_ranks(rank_file))
    assert [i for piece in (b"one", b" two", b" three", b"one") for i in merger[piece]] == library.encode_ordinary("one two threeone")
