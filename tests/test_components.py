"""Connected components of a graph of links."""

import random

from orderlens.operators import components


def test_long_chains_need_few_rounds(spark, monkeypatch):
    written = []
    materialize = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, purpose: written.append(purpose) or materialize(df, purpose))
    names = list(range(1000))
    random.Random(4).shuffle(names)
    links = [(a, b) for a, b in zip(names, names[1:])] + [(2000, 2001), (2001, 2000), (2002, 2002), (None, 5), (3000, 2001)]
    found = {row["node"]: row["component"] for row in components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {**{name: 0 for name in names}, 2000: 2000, 2001: 2000, 3000: 2000}
    assert written.count("component-large") <= 16  # one per round
