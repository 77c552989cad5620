"""The per-label sample against a brute-force version on random small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pixelfold.operators import sampling

LABELS = ["a", "B", "Crème", "Crème", "x y"]
NAMES = ["1_100.jpg", "36_100.jpg", "100_100.jpg", "v2_100.jpg", "é_100.jpg", "Z.jpg"]


@st.composite
def tables(draw):
    rows = {}
    for _ in range(draw(st.integers(0, 25))):
        label = draw(st.sampled_from(LABELS))
        path = f"{label}/{draw(st.sampled_from(NAMES))}"
        rows[path] = (path, label, draw(st.one_of(st.none(), st.lists(st.floats(-5, 5), min_size=2, max_size=2))))
    copies = [rows[p] for p in draw(st.lists(st.sampled_from(sorted(rows)), max_size=5))] if rows else []
    return list(rows.values()) + copies


def _expected(rows, n):
    by = {}
    for r in {r[0]: r for r in rows}.values():
        by.setdefault(r[1], []).append(r)
    out = set()
    for group in by.values():
        group.sort(key=lambda r: r[0].encode("utf-8"))
        out |= {r[0] for r in group[:n]}
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables(), st.integers(1, 4), st.integers(1, 4))
def test_sample_matches_brute_force(spark, rows, n, parts):
    df = spark.createDataFrame(rows, "path string, label string, features array<double>").repartition(parts)
    want = _expected(rows, n)
    window = [r.path for r in sampling.first_n_per_group(df, n=n, copies=True).collect()]
    payload = [r.path for r in sampling.first_n_with_payload(df, n=n, copies=True).collect()]
    assert sorted(window) == sorted(want) and sorted(payload) == sorted(want)
