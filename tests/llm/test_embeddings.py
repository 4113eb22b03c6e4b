"""Vector links against a comparison of all pairs, on vectors made for the tests."""

import numpy as np

from clicktide.llm.components import connected_components, local_components
from clicktide.llm.embeddings import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def expected(rows, threshold):
    ids = {r[0] for r in rows}
    near = {i: set() for i in ids}
    for a in rows:
        for b in rows:
            if a[0] == b[0] or a[2] is None or a[2] != b[2]:
                continue
            x, y = (np.array([np.nan if v is None else v for v in r[1] or []], float)
                    for r in (a, b))
            if len(x) == len(y) and len(x) and np.isfinite(x).all() and np.isfinite(y).all() \
                    and x.any() and y.any() \
                    and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                near[a[0]].add(b[0])
    low = {i: i for i in ids}
    for _ in ids:
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in ids}
    return {i: (len(near[i]), low[i], low[i] == i) for i in ids}


def test_links_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(12, 40))
    rows = [(int(i), [float(np.float32(v)) for v in middles[i % 12] + draw.normal(size=40) * 0.2],
             int(i % 3), "x") for i in range(160)]
    rows += [(200, None, 1, "x"), (201, [0.0] * 40, 1, "x"), (202, [None] + [1.0] * 39, 1, "x"),
             (203, [float("nan")] * 40, 1, "x"), (204, rows[0][1], None, "x"),
             (205, rows[0][1], 0, "x"), (206, rows[0][1], 0, "x"), (207, [1.0, 2.0], 0, "x"),
             (208, [2.0, 4.0], 0, "x"), (209, [float("inf")] * 40, 1, "x"), (210, [], 0, "x")]
    found = link_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, tile=20).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected(rows, 0.93)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == (
        {i: 100 for i in range(101, 141)} | {i: 7 for i in range(8, 30)})
    a, b = np.array(links[:40]).T - 100
    assert local_components(a[::-1], b[::-1], 42).tolist() == [0] * 41 + [41]
