"""Connected components against a search from every id."""

import glob
import random

from lakeloom.llm.components import connected_components
from lakeloom.session import checkpoint_root


def test_random_links(spark):
    pick = random.Random(2)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(7, 7), (5, -3), (-3, 5), (5, -3)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    assert found.keys() == near.keys()
    for start in near:
        seen, waiting = {start}, [start]
        while waiting:
            new = near[waiting.pop()] - seen
            seen |= new
            waiting += new
        assert found[start] == min(seen)


def test_turns_grow_with_the_logarithm_of_a_chain(spark):
    """The smallest id lies at the end of a chain whose ids rise towards it."""
    links = [(i, i + 1) for i in range(1, 400)] + [(400, 0)]
    before = set(glob.glob(f"{checkpoint_root(spark)}/components-*/*"))
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["component"] for r in found} == {0} and len(found) == 401
    assert len(set(glob.glob(f"{checkpoint_root(spark)}/components-*/*")) - before) <= 13
