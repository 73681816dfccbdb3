import re

from blotter.llm.exact_dedup import exact_duplicates


def brute(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    found = []
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        found += [(i, keep, len(ids), i == keep) for i in ids]
    return sorted(found, key=str)


def result(df):
    return sorted(map(tuple, df.select("doc_id", "keep_id", "group_size", "kept").collect()), key=str)


def test_matches_brute_force_on_odd_rows(table, odd_rows):
    assert result(exact_duplicates(table(odd_rows))) == brute(odd_rows)


def test_same_length_and_beginning_are_not_enough(table):
    start = "a" * 300
    rows = [(1, start + "b"), (2, start + "c"), (3, start + "b"), (4, start + "\t\tb"), (5, start + " b")]
    assert result(exact_duplicates(table(rows))) == brute(rows)


def test_keeps_other_columns_and_takes_an_empty_table(table):
    df = exact_duplicates(table([]))
    assert df.count() == 0
    assert df.columns[:3] == ["doc_id", "text", "source"] and df.columns[-3:] == ["keep_id", "group_size", "kept"]
