import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

# Columns that the operators also use inside; their contents are made up and must not matter.
CLASHING = "id rid key row text_ kept link shard slot n bucket fingerprint ids length start spans label host line _hash".split()


@pytest.fixture()
def table(spark):
    """Builds documents from ``(doc_id, text)`` or ``(doc_id, text, source)`` with columns of clashing names."""

    def build(rows):
        full = [(*row, "src")[:3] + ("x",) * len(CLASHING) for row in rows]
        names = ", ".join(f"{c} string" for c in CLASHING)
        return spark.createDataFrame(full, f"doc_id long, text string, source string, {names}")

    return build


@pytest.fixture()
def odd_rows():
    """Null, empty and blank texts, a null id, a repeated row, copies, accents and a long text."""
    long_text = " ".join(f"word{i} über {i * i}" for i in range(20_000))
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (None, "only text without an id"),
        (5, "one"),
        (5, "one"),
        (6, "naïve 漢字 😀 text's end\n\n"),
        (7, "naïve 漢字 😀 text's end\n\n"),
        (8, long_text),
        (9, long_text + " more"),
    ]
