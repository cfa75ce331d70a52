"""Connected components against a union-find, long chains included."""

import random

from roadrisk.operators.components import connected_components


def by_union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(7)
    chain = [f"c{i:04d}" for i in range(1000)]
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:]))
    links += [(f"r{rng.randrange(300)}", f"r{rng.randrange(300)}") for _ in range(170)]
    links += [("hub", f"leaf{i}") for i in range(400)] + [links[5], links[5][::-1]]
    links = [(a, b) for a, b in links if a != b]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "a string, b string"), "a", "b").collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component for r in got} == by_union_find(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([("x", "x")], "a string, b string"), "a", "b").count() == 0
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0
