"""Every job over a folder of small tables, column by column against plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from test_byte_bpe import PATTERN
from test_conversation_trie import brute as brute_trie
from test_conversation_trie import talks
from test_filter_audit import brute as brute_audit
from test_simhash import brute_components, plain_fingerprint
from tokenizers import Tokenizer

from blotter.llm import byte_bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data):
    return hashlib.sha256(data).hexdigest()


def made_up_texts():
    """Texts by id: odd ones, prose, copies, near copies, a shared passage and made-up insults."""
    rng = random.Random(8)

    def prose(n):
        return " ".join(rng.choice("river stone Über light 42 #tag house walks 漢字 over".split()) + rng.choice(["", "s", "\n"]) for _ in range(n))

    texts = dict(enumerate([None, "", " \n\t ", "one", "a b c a b c", "same line\nsame line\n \n \nend", "x\x0by  z", "x y z"]))
    texts |= {10 + i: " ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for i in range(10)}
    texts |= {20 + i: texts[10 + i].replace(" ", "  ", 3) for i in range(3)} | {23: texts[15] + " more"}
    passage = prose(60)
    texts |= {30 + i: f"{prose(40)} {passage} {prose(30 + i)}" for i in range(4)} | {40: "ab" * 700, 41: prose(5000)}
    texts |= {100 + i: prose(60) + (" you dreadful blorkhead " if i % 3 == 0 else " ") + prose(20) for i in range(150)}
    return texts


TEXTS = made_up_texts()
LANGS = {i: ("en", None, "", "fr")[i % 4] for i in TEXTS}
LABELS = {i: (i % 2, int("blorkhead" in (t or ""))) for i, t in TEXTS.items() if i >= 8}
ARTICLE = "<html><body><nav><a href=/>Home</a></nav><article><p>Rain &amp; wind  reached\nthe coast {0}.</p><p>Boats stayed in port, as they had all week.</p></article></body></html>"
PAGES = {1: None, 2: "", 3: "tiny", 4: "tiny", 9: ARTICLE.format("é"), 5: ARTICLE.format("é"), 7: ARTICLE.format("é"), 8: ARTICLE.format("today")}


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    documents = [(i, t, LANGS[i], "host", len(t or "")) for i, t in TEXTS.items()]
    save("documents", documents, "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(i, *x) for i, x in LABELS.items()], "doc_id long, quality int, toxic int")
    save("pages", [(i, f"http://example.org/{i}", h) for i, h in PAGES.items()], "page_id long, url string, html string")
    save("conversations", talks(), "conv_id long, turn int, role string, text string")
    return folder


def by_id(df, columns, key="doc_id"):
    """The rows as tuples of ``columns`` by id, each id once."""
    rows = df.collect()
    found = {r[key]: tuple(r[c] for c in columns.split()) for r in rows}
    assert len(found) == len(rows)
    return found


def test_document_quality(spark, base_dir):
    want = {}
    for i, text in TEXTS.items():
        text = text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = len({at + k for at, w in enumerate(windows) if seen[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
    columns = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
    found = by_id(queries.document_quality(spark, base_dir), columns + " kept")
    assert {i: r[:-1] for i, r in found.items()} == want
    assert not any(r[-1] for r in found.values() if r[-2]) and all(found[i][-1] for i in range(10, 15))


def test_near_copies(spark, base_dir):
    prints = {i: plain_fingerprint(re.sub(r"[\x09-\x0D]", " ", t or ""), 4) for i, t in TEXTS.items()}
    component = brute_components(prints)
    found = by_id(queries.near_copies(spark, base_dir), "fingerprint component_id")
    assert found == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_byte_tokens(spark, base_dir):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("x", pat_str=PATTERN, mergeable_ranks=byte_bpe.parsed_ranks(ranks), special_tokens={})
    want = {}
    for i, text in TEXTS.items():
        ids = library.encode_ordinary(text or "")
        want[i] = (len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode()))
    assert by_id(queries.byte_tokens(spark, base_dir), "n_tokens ids_sha256 decoded_sha256") == want


def test_archived_pages(spark, base_dir):
    want = {}
    for i, html in PAGES.items():
        payload = (html or "").encode()
        first = min(j for j, other in PAGES.items() if (other or "").encode() == payload)
        revisit = len(payload) >= 100 and first != i
        want[i] = (len(payload), sha(payload), "revisit" if revisit else "response", first if revisit else None)
    columns = "payload_bytes payload_digest record_type refers_to"
    assert by_id(queries.archived_pages(spark, base_dir), columns, "page_id") == want


def test_document_toxicity(spark, base_dir):
    found = by_id(queries.document_toxicity(spark, base_dir), "held_out score predicted")
    assert found.keys() == TEXTS.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    judged = [i for i in LABELS if found[i][0]]
    assert sum(LABELS[i][1] for i in judged) > 3
    assert [found[i][2] for i in judged] == [LABELS[i][1] for i in judged]


def test_page_texts(spark, base_dir):
    article = "Rain & wind reached the coast {0}.\nBoats stayed in port, as they had all week."
    texts = {1: "", 2: "", 3: "tiny", 4: "tiny", 8: article.format("today")} | dict.fromkeys((5, 7, 9), article.format("é"))
    found = by_id(queries.page_texts(spark, base_dir), "url text n_chars", "page_id")
    assert found == {i: (f"http://example.org/{i}", t, len(t)) for i, t in texts.items()}


def test_packed_sequences(spark, base_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    library.encode_special_tokens = True
    ids = {i: np.array(library.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in TEXTS.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, base_dir).collect():
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"] : r["start"] + r["length"]].tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for rows, lengths in ((pieces, {i: len(x) for i, x in ids.items()}), (sequences, None)):
        for key, parts in rows.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == lengths[key] if lengths else at <= 2048
    assert pieces.keys() == ids.keys()


def test_repeated_passages(spark, base_dir):
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    seen = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - 199):
            if seen[b[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        starts = int((gone[:-1] & ~np.concatenate(([False], gone[:-1]))[: len(b)]).sum())
        want[i] = (len(b), len(b) - len(kept), starts, sha(kept))
    assert sum(w[2] for w in want.values()) > 10
    assert by_id(queries.repeated_passages(spark, base_dir), "n_bytes n_removed n_spans kept_sha256") == want


def test_exact_copies(spark, base_dir):
    same = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in TEXTS.items()}
    groups = defaultdict(list)
    for i, text in same.items():
        groups[text].append(i)
    want = {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, sha(t.encode())) for i, t in same.items()}
    assert by_id(queries.exact_copies(spark, base_dir), "keep_id group_size kept text_sha256") == want


def test_document_shards(spark, base_dir):
    found = by_id(queries.document_shards(spark, base_dir), "size text_crc32 law grown_shard shard slot")
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    assert {i: r[:4] for i, r in found.items()} == {i: (len(b) + 1, zlib.crc32(b), "rows", None) for i, b in data.items()}
    slots = defaultdict(list)
    for *_, shard, slot in found.values():
        slots[shard].append(slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_conversation_prefixes(spark, base_dir):
    found = queries.conversation_prefixes(spark, base_dir)
    names = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
    assert {tuple(r) for r in found.select(*names).collect()} == brute_trie(talks())


def test_filter_interactions(spark, base_dir):
    names = "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    rows = queries.filter_interactions(spark, base_dir).select(*names).collect()
    want = brute_audit([(i, t, LANGS[i]) for i, t in TEXTS.items()], LABELS)
    assert len(rows) == len(want) and {tuple(r[:3]): list(r[3:]) for r in rows} == want


def test_stored_token_ids(spark, base_dir):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    want, at = {}, 0
    for i, text in sorted(TEXTS.items()):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        want[i] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert by_id(queries.stored_token_ids(spark, base_dir), "start n_tokens ids_crc32") == want
