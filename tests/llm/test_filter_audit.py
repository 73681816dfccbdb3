import re
from itertools import permutations

from blotter.llm.filter_audit import audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fails(docs):
    """The filters that each ``(id, text, part)`` fails, by their definitions."""
    found = []
    for i, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        tests = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search("[#$%&*|]", text) is not None,
            any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in docs),
        )
        found.append({f for f, failed in zip("ABCDE", tests) if failed})
    return found


def brute(docs, labels):
    """Run the filters in every order over the documents themselves."""
    rows, failed = {}, fails(docs)
    for part in {p or "" for _, _, p in docs}:
        own = [(i, f) for (i, _, p), f in zip(docs, failed) if (p or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[name] += len(gone)
                every = [f for _, f in own if name in f]
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                rows[part, "".join(order), step] = [len(left), len(gone), len(every) - len(gone), sum(f == {name} for f in every), *lost]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def test_equals_running_the_filters_in_every_order(spark, table, odd_rows):
    def prose(seed, words=210):
        return " ".join(f"w{seed}x{i}" for i in range(words))

    docs = [(i, t, ("en", None, "")[k % 3]) for k, (i, t) in enumerate(odd_rows) if i != 5]
    docs += [(20 + i, prose(i % 4), ("en", "fr")[i % 2]) for i in range(12)] + [(40, prose(1) + " #", "en"), (41, "ABC " * 300, "en")]
    docs += [(42, prose(9).upper(), "fr"), (43, "a b " * 200, None), (44, prose(9).upper() + " 5%", "fr"), (19, prose(3), "de")]
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 45) if i % 4} | {900: (1, 1)}
    flags = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(24, None, None)], "doc_id long, quality int, toxic int")
    found = audit_filters(table(docs).withColumnRenamed("source", "lang"), flags).collect()
    assert len(found) == 600 * len({p or "" for _, _, p in docs})
    assert {tuple(r[:3]): list(r[3:]) for r in found} == brute(docs, labels)


def test_no_documents(spark, table):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(table([]).withColumnRenamed("source", "lang"), labels).count() == 0
