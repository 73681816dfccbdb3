import corpus_pipeline
from blotter.llm.common import stored


def test_every_stage_takes_effect_and_survives_odd_rows(table, odd_rows):
    def prose(seed, words=120):
        return " ".join(f"w{seed}x{i}" for i in range(words))

    passage = prose("shared", 60)
    rows = odd_rows + [(100, prose(1)), (101, prose(1)), (102, prose(2) + " " + passage), (103, prose(3) + " " + passage)]
    rows += [(104, prose(4, 2000)), (105, prose(4, 2000) + " more")]
    docs = table(rows).withColumnRenamed("length", "n_chars_").selectExpr("*", "0L AS n_chars")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stored(stage(docs.sparkSession, docs, ""), "pipeline_test")
        assert docs.columns == columns
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    quality, exact, near, cleaned = kept
    assert set(quality) == {8, 9, 100, 101, 102, 103, 104, 105}
    assert set(quality) - set(exact) == {101} and set(exact) - set(near) == {9, 105}
    assert set(cleaned) == set(near) and passage in near[102]
    # The passage stays in one of the two; the other loses it and the end of the word before, which they share too.
    assert sorted(passage in cleaned[i] for i in (102, 103)) == [False, True] and cleaned[100] == near[100]
    assert sum(len(near[i]) - len(cleaned[i]) for i in (102, 103)) == len("x119 " + passage)
    name, pack = corpus_pipeline.STAGES[-1]
    assert {r["doc_id"] for r in pack(docs.sparkSession, docs, "").collect()} == set(cleaned)


def prose(seed, words=120):
    return " ".join(f"w{seed}x{i}" for i in range(words))


def through(docs, stages):
    """The ``(doc_id, text)`` that the first ``stages`` stages leave, in order of the texts."""
    docs = docs.selectExpr("*", "0L AS n_chars")
    for _, stage in corpus_pipeline.STAGES[:stages]:
        docs = stored(stage(docs.sparkSession, docs, ""), "pipeline_test")
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=lambda r: r[1])


def test_a_row_delivered_twice_stays_whole_once(table):
    rows = [(1, prose("a")), (1, prose("a")), (None, prose("b")), (None, prose("b")), (2, prose("c"))]
    assert through(table(rows), 4) == [(1, prose("a")), (None, prose("b")), (2, prose("c"))]


def test_lines_that_a_host_repeats_go(table):
    rows = [(i, f"{prose('menu', 10)}\n{prose(i)}\n{prose('footer', 5)}") for i in range(30)]
    assert through(table(rows), 1) == sorted(((i, prose(i)) for i in range(30)), key=lambda r: r[1])


def test_rows_that_share_an_id_are_judged_one_by_one(table):
    rows = [(None, "short"), (None, prose("a")), (7, "a b c " * 40), (7, prose("b")), (7, prose("c", 2000) + " more")]
    rows += [(1, prose("c", 2000)), (None, prose("c", 2000) + " end")]
    assert through(table(rows), 3) == [(None, prose("a")), (7, prose("b")), (1, prose("c", 2000))]


def test_no_documents(table):
    docs = table([]).selectExpr("*", "0L AS n_chars")
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(docs.sparkSession, docs, ""), "pipeline_test")
        assert docs.count() == 0


def test_stages_leave_no_inner_steps_but_the_last(spark, table):
    rows = [(i, prose(i)) for i in range(5)]
    docs = table(rows).selectExpr("*", "0L AS n_chars")
    earlier = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, ""), "pipeline_test")
        assert all(t.discarded for t in earlier) and docs.count() == 5
        earlier += corpus_pipeline.inner_steps
    # A stage that reads what has not been written yet keeps it.
    unwritten = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert corpus_pipeline.drop_exact_copies(spark, unwritten, "").count() == 5
