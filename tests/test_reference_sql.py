"""Every job that has reference SQL gives the same rows as that SQL, on two table sets.

Jobs and their SQL are paired by name: ``category_counts`` and ``CATEGORY_COUNTS_SQL``.
``sf0.001`` is a clean small scale; ``odd`` holds nulls, repeated rows and repeated keys.
"""

import pytest

from blotter.plans import analytics, modelling, patterns, publish, quality, reference, snapshots
from helpers import compare, data_dir

MODULES = (analytics, reference, quality, snapshots, modelling, patterns, publish)

# Jobs whose SQL constant carries another job's name (same result by definition).
SHARED_SQL = {"incremental_update_merge": "APPLY_INCIDENT_UPDATES_SQL"}


def _pairs():
    pairs = []
    for module in MODULES:
        for attr in dir(module):
            if not attr.endswith("_SQL") or not attr.isupper():
                continue
            fn = getattr(module, attr[: -len("_SQL")].lower(), None)
            if callable(fn):
                pairs.append((fn.__name__, fn, getattr(module, attr)))
    for fn_name, sql_name in SHARED_SQL.items():
        pairs.append((fn_name, getattr(snapshots, fn_name), getattr(snapshots, sql_name)))
    return sorted(pairs, key=lambda p: p[0])


PAIRS = _pairs()


def test_pairs_found():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, scale, name, fn, sql):
    base = data_dir(scale)
    ok, msg = compare(fn(spark, base), sql, base)
    assert ok, f"{name} on {scale}: {msg}"
