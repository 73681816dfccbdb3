import re
from collections import Counter

from blotter.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(table, odd_rows):
    rows = odd_rows[:3] + odd_rows[6:] + [(20, "a b c a b c a b"), (21, "x x x x"), (22, "# a|b\n# a|b\n\nq"), (23, "a b c d a b c")]
    found = apply_quality_rules(table(rows)).collect()
    assert len(found) == len(rows)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in found} == {i: brute(t) for i, t in rows}


def test_base_rules_and_boilerplate(table):
    def prose(seed, words=60):
        return " ".join(f"w{seed}x{i}" for i in range(words))

    banner = " ".join(f"banner{i}" for i in range(80))
    copied = "\n".join(prose(f"c{i}", 20) for i in range(5))
    rows = [(i, f"{banner}\n{prose(i, 5)}") for i in range(30)]  # little but the banner
    rows += [(100 + i, f"{banner}\n{prose(100 + i, 200)}") for i in range(30)]  # an article with the banner
    rows += [(200 + i, copied + f"\nand{i}") for i in range(30)]  # near copies of one clean document
    rows += [(300, prose(300, 49)), (301, prose(301, 50)), (302, "a b c " * 30), (303, f"{banner}\nelsewhere", "other")]
    verdict = {r["doc_id"]: r for r in apply_quality_rules(table(rows)).collect()}
    assert not any(verdict[i]["kept"] or verdict[i]["base_failed"] for i in range(30))
    assert all(verdict[i]["kept"] for i in [*range(100, 130), 301, 303])
    assert sum(verdict[i]["kept"] for i in range(200, 230)) == 1
    assert verdict[300]["base_failed"] and verdict[302]["base_failed"]


def test_several_shared_lines_beside_a_hot_group_of_copies(table):
    def prose(seed, words):
        return " ".join(f"w{seed}x{i}" for i in range(words))

    frame = "\n".join(prose(f"menu{i}", 20) for i in range(5))
    rows = [(i, f"{frame}\n{prose(i, 8)}") for i in range(60)]  # little but menu lines
    copied = "\n".join(prose(f"c{i}", 50) for i in range(6))
    rows += [(100 + i, f"{frame}\n{copied}\nno{i}") for i in range(150)]  # near copies of one article
    rows += [(300 + i, f"{frame}\n{copied}") for i in range(50)]  # and exact ones
    verdict = {r["doc_id"]: r for r in apply_quality_rules(table(rows)).collect()}
    texts = dict(rows)
    kept = {i for i, r in verdict.items() if r["kept"]}
    assert len({texts[i] for i in kept}) == 1 and min(kept) >= 100  # one version of the article, with its exact copies
    assert all(verdict[i]["n_boilerplate_words"] == 100 for i in [*range(60), *kept])
    assert all(verdict[i]["text"] == texts[i].removeprefix(frame + "\n") for i in [*range(60), *kept])


def test_pages_of_boilerplate_alone_go_but_for_one(table):
    menu = "\n".join(" ".join(f"m{k}x{i}" for i in range(40)) for k in range(5))
    for own in (3, 8, 12):
        rows = [(i, menu + "\n" + " ".join(f"w{i}x{k}" for k in range(own))) for i in range(200)]
        assert sum(r["kept"] for r in apply_quality_rules(table(rows)).collect()) <= 1


def test_null_host_null_id_and_empty_table(table):
    text = " ".join(map(str, range(60)))
    rows = apply_quality_rules(table([(None, text, None), (1, text, None)])).collect()
    assert [r["kept"] for r in rows] == [True, True]
    assert apply_quality_rules(table([])).count() == 0
