"""Test connected components, proximity and spelling suggestions against brute-force references."""

import random
from collections import Counter
from pathlib import Path

import pytest
from tarmac.functions.geo import to_cartesian
from tarmac.operators import components
from tarmac.operators.components import assign_connected_components
from tarmac.operators.proximity import find_proximity_edges
from tarmac.operators.spellings import suggest_spellings
from tarmac.session import get_shared_folder
from tests.support import plain
from tests.support.builders import make_airport, make_airports_df
from tests.support.compare import rows

pytestmark = pytest.mark.usefixtures("as_if_large")

METRES_PER_DEGREE = 111_194.93


def make_airports_at(spark, positions):
    airports = [
        make_airport(n, latitude=pos[0], longitude=pos[1])
        for n, pos in enumerate(positions)
    ]
    return make_airports_df(spark, airports)


def groups_by_all_pairs(positions, radius_metres):
    edges = [
        (src, dst)
        for src, origin in enumerate(positions)
        for dst in (plain.metres_between(origin, positions) <= radius_metres).nonzero()[
            0
        ]
    ]
    return plain.groups(range(len(positions)), edges)


@pytest.mark.parametrize("links_per_task", [300, components.LINKS_PER_TASK])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    shared_dir = Path(get_shared_folder(spark))
    initial_dir_count = len(list(shared_dir.glob("tarmac-rows-*")))
    rng = random.Random(6)
    ids = rng.sample(range(-(2**40), 2**40), 3000)
    chain_ids = ids[:1000]
    star_ids = sorted(ids[1000:2000])
    random_ids = ids[2000:]
    edges = list(zip(chain_ids, chain_ids[1:])) + [
        (star_ids[-1], node) for node in star_ids
    ]
    edges += [(rng.choice(random_ids), rng.choice(random_ids)) for _ in range(450)] * 2

    nodes_df = spark.createDataFrame([(node,) for node in ids], "id long")
    components_df = assign_connected_components(
        nodes_df, "id", spark.createDataFrame(edges, "node long, other long")
    )
    assert rows(components_df) == plain.groups(ids, edges)
    assert len(list(shared_dir.glob("tarmac-rows-*"))) == initial_dir_count + 1


def test_dense_cluster_yields_about_one_edge_per_point(spark):
    points_df = spark.range(100_000).selectExpr(
        "id", "10 + rand(1) / 200 AS latitude", "10 + rand(2) / 200 AS longitude"
    )
    assert (
        find_proximity_edges(points_df.withColumns(to_cartesian()), 500).count()
        < 110_000
    )


def test_spelling_suggestions_for_short_and_long_strings(spark):
    rng = random.Random(9)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"aBé \U0001f6eb"])
            text = text[:index] + inserted + text[index + rng.randrange(2) :]
        return text

    originals = [
        "".join(rng.choices("abcé", k=size)) for size in (4, 5, 9, 46, 48, 49, 51, 130)
    ]
    counts = Counter(
        {add_typos(text): rng.choice([1, 2, 3, 6, 9]) for text in originals * 24}
    )
    normalized = {
        text: text.strip(" ").lower() for text in counts if len(text.strip(" ")) >= 4
    }

    expected = []
    for text in normalized:
        candidates = [
            (
                plain.edit_distance(normalized[text], normalized[other]),
                -counts[other],
                other,
            )
            for other in normalized
            if counts[other] >= 3 * counts[text]
            and abs(len(normalized[other]) - len(normalized[text])) <= 2
        ]
        if candidates and min(candidates)[0] <= 2:
            expected.append(
                (text, counts[text], min(candidates)[2], min(candidates)[0])
            )
    counts_df = spark.createDataFrame(
        [*counts.items(), (None, 5)], "text string, count long"
    )
    assert len(expected) > 30
    assert rows(suggest_spellings(counts_df)) == sorted(expected)
