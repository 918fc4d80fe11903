import itertools
import random

import pytest

from docklens.operators.components import connected_components
from docklens.plans.models import build_station_dimension
from docklens.spatial.walking import neighbour_pairs, walkable_groups
from tests.builders import make_df, make_info_df, listing, values

pytestmark = pytest.mark.usefixtures("many_tasks")


def make_station_dimension(locations):
    return build_station_dimension(
        make_info_df(
            *(listing(f"{n:05}", 1, *coords) for n, coords in enumerate(locations))
        )
    )


def test_connected_components_with_random_locality():
    rng = random.Random(4)
    chain_edges = [(0, n, n + 1) for n in range(60)]
    star_edges = [(1, 100 * (n % 2), n + 1) for n in range(40)]
    edges = [(*edge, rng.randrange(1000)) for edge in chain_edges + star_edges]
    components_df = connected_components(
        make_df("graph bigint, source bigint, target bigint, locality bigint", edges)
    )
    rows_by_component = itertools.groupby(
        values(components_df, "graph", "component", "node"), key=lambda row: row[:2]
    )
    assert sorted([node for *_, node in rows] for _, rows in rows_by_component) == [
        list(range(61)),
        [0, *range(1, 41, 2)],
        [*range(2, 41, 2), 100],
    ]
