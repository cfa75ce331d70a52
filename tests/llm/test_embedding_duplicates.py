"""Links and groups of embeddings against all pairs."""

import math

import numpy as np

from roadrisk.llm.embedding_duplicates import embedding_duplicates, nearest_cell


def test_links_and_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(40, 24)):
        for spread in (0, 0, 0.02, 0.05, 0.1, 0.15, 0.2):
            rows.append(((centre + rng.normal(size=24) * spread).astype(np.float32).tolist(), int(rng.integers(2))))
    rows = [(i, v, k) for i, (v, k) in enumerate(rows)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [math.nan] * 24, 1), (903, [None] * 24, 1), (904, rows[0][1], None),
           (905, [1.0, 2.0], 1), (906, [2.0, 4.0], 1), (907, [], 1), (5, rows[5][1], rows[5][2]), (None, rows[0][1], 1)]
    frame = spark.createDataFrame([(i, v, k, "x") for i, v, k in rows + odd],
                                  "vec_id long, embedding array<float>, label int, table string")
    group = {i: i for i, *_ in rows}
    links = dict.fromkeys(group, 0)
    x = np.array([v for _, v, _ in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = [(i, j) for i in range(len(rows)) for j in range(i) if rows[i][2] == rows[j][2] and x[i] @ x[j] >= 0.98]
    for i, j in near:
        links[i] += 1
        links[j] += 1
        low, high = sorted((group[i], group[j]))
        group = {k: low if g == high else g for k, g in group.items()}
    got = {r.vec_id: r for r in embedding_duplicates(frame).collect()}
    assert len(got) == len(rows) + 8 and len(near) > 100
    assert {i: got[i].n_links for i in links} == links
    assert {i: got[i].component_id for i in group} == group
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, 907))
    assert got[906].component_id == 905 and got[905].n_links == 1
    assert embedding_duplicates(frame.limit(0)).count() == 0


def test_cells_are_the_nearest_lattice_points():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 8)) * 2
    cells = nearest_cell(x)
    doubled = 2 * cells
    assert (doubled == np.rint(doubled)).all() and (cells.sum(axis=1) % 2 == 0).all()
    # no point of the lattice is farther than 1 from its nearest lattice point
    assert (np.linalg.norm(x - cells, axis=1) <= 1 + 1e-9).all()
