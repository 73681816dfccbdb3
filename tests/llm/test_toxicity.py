import random

import pytest
from pyspark.sql import functions as F

from blotter.llm.toxicity import Lexicon, fit, labelled_sample, learn_terms, score_toxicity, window_sums

# Mild insults in made-up texts, as the terms to learn.
INSULTS = ["blockhead", "numbskull", "dimwit"]


def edits(word):
    for i in range(len(word) + 1):
        yield word[:i] + "x" + word[i:]
        yield word[:i] + "x" + word[i + 1 :]
        yield word[:i] + word[i + 1 :]


def test_every_single_error_is_caught_and_no_double_one():
    lexicon = Lexicon({f"{w}$": 5.0 for w in INSULTS} | {"dunder": 3.0})
    assert all(lexicon[x] == 5 for w in INSULTS for x in edits(w))
    assert lexicon["dunderheaded"] == 3 and lexicon["thunder"] == 0
    assert not any(lexicon[x] for x in ("blxckhxad", "dmwt", "numbskullish", "head", "", "the"))


def test_quotations_and_windows():
    lexicon = Lexicon({f"{w}$": 5.0 for w in INSULTS})
    filler = " ".join(["word"] * 30)
    assert window_sums(f"You dimwit, you blockhead! {filler} numbskull", lexicon) == (15, 0, 10, 35)
    assert window_sums('He wrote "what a dimwit" to her', lexicon)[:2] == (0, 5)
    assert window_sums("", lexicon) == (0, 0, 0, 0)


@pytest.fixture(scope="module")
def labelled():
    random.seed(4)
    rows = []
    for i in range(400):
        words = [f"w{random.choice('abcdefghijklmnop')}{random.choice('qrstuvw')}" for _ in range(40)]
        if i % 4 == 0:
            words[random.randrange(40)] = random.choice(INSULTS)
            words[random.randrange(40)] = random.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_accuracy(spark, table, labelled):
    train = spark.createDataFrame([(t, y) for i, t, y in labelled if i % 5], "text string, label int")
    terms, model = fit(train)
    test = [(i, t, y) for i, t, y in labelled if i % 5 == 0]
    odd = [(1000, None), (None, ""), (1001, "you dimwitt and blokhead"), (1002, "word " * 50_000)]
    found = score_toxicity(table([r[:2] for r in test] + odd), terms, model).collect()
    scores = {r["doc_id"]: r["score"] for r in found}
    assert len(found) == len(test) + 4 and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in test) >= 0.97 * len(test)
    assert scores[1001] > 0.5 > max(scores[1000], scores[None], scores[1002])


def test_copies_do_not_crowd_out_other_texts(spark, labelled):
    rows = [(t, y) for _, t, y in labelled]
    first = spark.createDataFrame(rows, "text string, label int").orderBy(F.xxhash64("text")).first()
    terms, _ = fit(spark.createDataFrame(rows + [tuple(first)] * 600, "text string, label int"), max_labelled=500)
    assert {f"{w}$" for w in INSULTS} <= set(terms)


def test_labels_of_one_kind(spark, table):
    for rows, toxic in (([("a", 1), ("b", 1)], True), ([("a", 0)], False), ([], False)):
        terms, model = fit(spark.createDataFrame(rows, "text string, label int"))
        assert terms == {} and (score_toxicity(table([(1, "a")]), terms, model).first()["score"] > 0.5) == toxic


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_the_automaton_agrees_with_edit_distances():
    rng = random.Random(6)
    words = ["".join(rng.choices("abc", k=rng.randrange(3, 8))) for _ in range(2000)]
    terms = {w: rng.randrange(1, 9) for w in words[:60] if len(w) >= 4}
    lexicon = Lexicon({f"{w}$": x for w, x in terms.items()})
    for word in words:
        near = max([x for w, x in terms.items() if distance(w, word) <= 1], default=0)
        assert lexicon.misspelled(word) == near and lexicon.may_be_misspelled(word) >= (near > 0)


def test_rare_and_short_insults_are_found_misspelled(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1200):
        words = [f"w{rng.choice('abcdefghijklmnop')}{rng.choice('qrstuvw')}" for _ in range(40)] + ["crab"] * (i % 3 == 1)
        if i % 4 == 0:  # a frequent insult, one in every tenth toxic text, and one of four letters
            words[i % 40] = "numbskull" if i % 40 else "blockhead"
            words[(i + 7) % 40] = "dolt" if i % 80 == 0 else "numbskull"
        rows.append((" ".join(words), int(i % 4 == 0)))
    # Made up: a word of clean texts that is one letter from an insult.
    rows += [(f"a bolt and wa{c} wb{c}", 0) for c in "qrstuvw"]
    lexicon = Lexicon(learn_terms(spark.createDataFrame(rows, "text string, label int")))
    assert all(lexicon[w] > 1 for w in ("dolt", "dollt", "doltt", "dult", "blokhead", "blockheed", "numskull"))
    assert lexicon["bolt"] == lexicon["crab"] == lexicon["waq"] == 0


def test_sample_takes_each_text_once_and_keeps_to_its_size(spark, table):
    rows = [(i, f"text {i % 3000}") for i in range(6000)] + [(7000 + i, "copy") for i in range(3000)] + [(99_999, None), (None, "x")]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows if i is not None] + [(99_999, None)], "doc_id long, label int")
    every = labelled_sample(table(rows), labels).collect()
    assert len(every) == len(set(every)) == 3003  # 3,000 texts, the copies with both labels, and the null text
    some = labelled_sample(table(rows), labels, max_labelled=500).collect()
    assert 450 < len(some) <= 500 and set(some) < set(every)
    assert labelled_sample(table([]), labels).count() == 0
