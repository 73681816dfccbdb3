import random
from collections import Counter

import pytest

from blotter.llm import repeated_spans
from blotter.llm.repeated_spans import LENGTH, remove_repeats


def brute(texts):
    """Spans of every text that strings found twice or more cover."""
    data = [(t or "").encode() for t in texts]
    times = Counter(x[i : i + LENGTH] for x in data for i in range(len(x) - LENGTH + 1))
    result = []
    for x in data:
        spans = []
        for i in range(len(x) - LENGTH + 1):
            if times[x[i : i + LENGTH]] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + LENGTH
                else:
                    spans.append([i, i + LENGTH])
        result.append(spans)
    return data, result


def check(table, texts):
    found = {r["doc_id"]: r for r in remove_repeats(table(list(enumerate(texts)))).collect()}
    for i, (text, spans) in enumerate(zip(*brute(texts))):
        keep = zip([0] + [b for _, b in spans], [a for a, _ in spans] + [len(text)])
        assert [[s["start"], s["end"]] for s in found[i]["spans"]] == spans
        assert (found[i]["n_bytes"], bytes(found[i]["kept"])) == (len(text), b"".join(text[a:b] for a, b in keep))


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(n))


def test_matches_brute_force(table, odd_rows):
    passage = words(60, "passage")
    texts = [text for _, text in odd_rows[:7]]
    texts += [f"{words(20, i)} {passage} {words(9, -i)}" for i in range(1, 9)]
    texts += [passage[i:] for i in (0, 1, 100, 150)]
    texts += ["x" * 199, "x" * 199, "y" * 200, "z" * 201, "ab" * 150, words(80, 1), words(80, 1), "q" * 200 + words(50, 2)]
    texts += [words(500, 3)[:k] + "!" + words(500, 3)[k:] for k in (199, 200, 201, 1500)]
    check(table, texts)


def test_long_texts_are_read_in_segments(table, monkeypatch):
    monkeypatch.setattr(repeated_spans, "SEGMENT", 300)
    passage = words(100, "long")
    check(table, [words(200, 5) + passage, passage + words(200, 6) + passage, words(30, 7)])


def test_characters_stay_whole(table):
    passage = "é" * 150
    rows = [(1, "aü" + passage + "漢"), (2, "b" + passage + "字"), (None, passage[:-1])]
    for r in remove_repeats(table(rows), keep_characters=True).collect():
        bytes(r["kept"]).decode()


@pytest.mark.parametrize("rows", [[], [(None, None), (None, None)], [(1, "short"), (1, "short")]])
def test_nothing_to_remove(table, rows):
    found = remove_repeats(table(rows)).collect()
    assert sorted((bytes(r["kept"]).decode() for r in found)) == sorted(t or "" for _, t in rows)


def test_one_place_of_each_string_is_kept(table):
    passage, other = (" ".join(f"{name}{i}" for i in range(80)) for name in ("p", "q"))
    own = ["a" * 150, "b" * 150, "c" * 150, "d" * 150]
    rows = [(i, f"{x} {passage} {x}") for i, x in enumerate(own)] + [(9, f"{other} between {other}")]
    rows += [(11, "e" * 300)]
    texts = dict(rows)
    kept = {r["doc_id"]: bytes(r["kept"]).decode() for r in remove_repeats(table(rows), keep_first=True).collect()}
    assert sum(passage in kept[i] for i in range(4)) == 1 and all(own[i] in kept[i] for i in range(4))
    assert kept[9].count(other[20:-20]) == 1 and "between" in kept[9]
    assert len(kept[11]) >= 1 and sum(kept[i] == texts[i] for i in range(4)) == 1
