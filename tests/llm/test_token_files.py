import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm import token_files


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ranks_of_every_size_come_back():
    rng = np.random.default_rng(1)
    for count in (0, 1, 3, 4, 5, 1001):
        ranks = rng.integers(0, 1 << 32, count, np.uint32) >> rng.integers(0, 32, count).astype(np.uint32)
        control, data = token_files.coded(ranks)
        assert (token_files.decoded(control, data, count) == ranks).all() and len(control) == -(-count // 4)
        assert len(data) == sum(max(1, -(-int(r).bit_length() // 8)) for r in ranks)


def test_files_hold_the_ids_of_the_tokenizers_library(table, odd_rows, definition, monkeypatch):
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    texts = {20: "<|endoftext|> it's  5%\n\n", 21: " " * 300_000 + "a", -3: "\r\n\t x  y ", 22: "a" * 5000}
    rows = odd_rows + list(texts.items())
    random.Random(2).shuffle(rows)
    monkeypatch.setattr(token_files, "BYTES_A_FILE", 100_000)
    monkeypatch.setattr(token_files, "TOKENS_A_BLOCK", 1000)
    folder, files = token_files.write_token_files(table(rows), definition)
    assert files.count() > 3
    found = sorted(token_files.read_token_files(folder, files).collect(), key=lambda r: r["start"])
    ids = [i for i, _ in rows]
    assert [r["id"] for r in found] == sorted(ids, key=lambda i: (i is not None, i or 0))
    want, at = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}, 0
    for r in found:
        assert np.frombuffer(r["ids"], "<u4").tolist() == want[r["id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(want[r["id"]]), zlib.crc32(r["ids"]))
        at += r["n_tokens"]


def test_no_documents(table, definition):
    assert token_files.read_token_files(*token_files.write_token_files(table([]), definition)).count() == 0


def test_a_frequent_id_takes_one_byte(table, definition):
    rows = [(i, "common " * 2000) for i in range(20)]
    folder, files = token_files.write_token_files(table(rows), definition)
    path = files.first()["path"]
    assert os.path.getsize(path.removeprefix("file:")) < 1.3 * 20 * 2002


def test_counts_are_added_up_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FAN_IN", 3)
    counts = spark.createDataFrame([([i % 5, 7, 50_000], [i, 3, 1]) for i in range(20)], "ids array<long>, counts array<long>")
    # Ids 0 to 4 occur 30, 34, 38, 42 and 46 times, 7 sixty times and 50,000 twenty times.
    assert token_files.most_frequent_first(counts).tolist() == [7, 4, 3, 2, 1, 0, 50_000]
