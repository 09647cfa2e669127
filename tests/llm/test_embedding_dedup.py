"""Embedding links against all pairs compared directly."""

import math

import numpy as np

from kinship.llm.embedding_dedup import link_embeddings


def expected(rows, least):
    ok = [i for i, (_, v, l) in enumerate(rows) if l is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    links = {i: set() for i in range(len(rows))}
    x = {i: np.array(rows[i][1], float) / np.linalg.norm(rows[i][1]) for i in ok}
    for a in ok:
        for b in ok:
            if a < b and rows[a][2] == rows[b][2] and len(x[a]) == len(x[b]) and x[a] @ x[b] >= least:
                links[a].add(b)
                links[b].add(a)
    out = []
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        first = min(rows[k][0] for k in seen)
        out.append((rows[i][0], len(links[i]), first, first == rows[i][0]))
    return sorted(out)


def test_matches_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(40):
        center = rng.normal(size=20)
        for _ in range(rng.integers(1, 12)):
            rows.append((len(rows), (center + rng.normal(size=20) * rng.choice([0, 0.05, 0.12])).astype(np.float32).tolist(), int(rng.integers(0, 2))))
    center = rng.normal(size=20)  # more vectors than a tile holds
    rows += [(1000 + i, (center + rng.normal(size=20) * 0.09).astype(np.float32).tolist(), 7) for i in range(1100)]
    v = rows[0][1]
    rows += [(5000, None, 0), (5001, [], 0), (5002, [0.0] * 20, 0), (5003, [float("nan")] * 20, 0), (5004, [None] * 20, 0), (5005, v, None), (5006, v[:5], rows[0][2]),
             (5007, v[:5], rows[0][2]), (5008, [float("inf")] + v[1:], 0), (5009, [x * 2 for x in v], rows[0][2])]
    df = spark.createDataFrame([(v, i, l, 3) for i, v, l in rows], "embedding array<float>, vec_id long, label int, rep int")
    assert sorted(map(tuple, link_embeddings(df).collect())) == expected(rows, 0.98)
    assert link_embeddings(df.limit(0)).count() == 0
