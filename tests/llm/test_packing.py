import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from blotter.llm.packing import pack


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_hold_every_token_once(table, odd_rows, definition):
    rows = [(i, text) for i, (_, text) in enumerate(odd_rows)] + [(50, "A\x1cb\xa0c ĲΣ Σ, don't. İx"), (51, "x " * 2047), (52, "x " * 4095)]
    tokenizer = Tokenizer.from_str(definition)
    pieces = {}
    found = pack(table(rows), definition).collect()
    for r in found:
        assert r["length"] <= 2048 and r["length"].bit_count() == 1 and r["offset"] == 0
        pieces.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
    for doc_id, text in rows:
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for start, own, total in sorted(pieces[doc_id]):
            assert (start, own, total) == (at, ids[at : at + len(own)], len(ids))
            at += len(own)
        assert at == len(ids)
    assert [len(pieces[i]) for i in (51, 52)] == [1, 2]
    in_order = sorted((r["sequence_id"], r["length"]) for r in found)
    assert [i for i, _ in in_order] == list(range(len(found)))
    assert [n for _, n in in_order] == sorted(n for _, n in in_order)


def test_null_ids_empty_table_and_window(table, definition):
    assert [r["doc_id"] for r in pack(table([(None, None), (None, None)]), definition).collect()] == [None, None]
    assert pack(table([]), definition).count() == 0
    with pytest.raises(ValueError):
        pack(table([]), definition, window=1000)
