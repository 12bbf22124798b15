"""Embedding links against all pairs, on vectors made up for the test."""

import numpy as np

from tests.llm.brute import components
from waferline.llm.embeddings import embedding_groups


def test_links_and_groups(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 24))
    near = [b + rng.normal(size=24) * 0.05 for b in base[:20] for _ in range(4)]
    vectors = [*base, *near, *[base[0]] * 30, base[1] * 3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [0.0] * 23, [1.0, 2.0]]
    table = spark.createDataFrame(rows + [(1_000 + k, v) for k, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {r.vec_id: tuple(r)[1:] for r in embedding_groups(table).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    least = components(range(len(vectors)), lambda a, b: linked[a, b])
    want = {i: (int(linked[i].sum()), least[i], least[i] == i) for i in range(len(vectors))}
    assert got == want | {1_000 + k: (0, 1_000 + k, True) for k in range(len(odd))}
    assert embedding_groups(table.limit(0)).count() == 0
