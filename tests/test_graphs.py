import random
from collections import Counter

import numpy as np
import pytest

from eventlens.analytics.marketing import OPTED_OUT_DEVICE_ID, channel_removal_effects
from eventlens.operators.graphs import connected_components, page_rank
from eventlens.operators.markov import removal_effects
from tests.awkward import generate_edge_case_tables
from tests.helpers import assert_rows, create_df


def test_connected_components_of_long_chain_star_and_cycle(spark, whole_or_split_keys):
    chain = random.Random(3).sample(range(-100, 100), 120)
    star = [(1999, leaf) for leaf in range(1000, 1100)]
    cycle = [(500, 501), (501, 502), (502, 500), (501, 500), (502, 502)]
    edges = create_df(
        spark, [*zip(chain, chain[1:]), *star, *cycle, (700, 700)], "a BIGINT, b BIGINT"
    )
    components = (chain, [1999, *range(1000, 1100)], [500, 501, 502])
    assert_rows(
        connected_components(edges),
        [(node, min(component)) for component in components for node in component],
    )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_matches_power_iteration(spark, whole_or_split_keys, iterations):
    weights = (
        np.random.default_rng(4).integers(0, 4, (12, 12))
        * (np.arange(12) % 4 != 0)[:, None]
    )
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 12
    )
    scores = np.full(12, 1 / 12)
    for _ in range(iterations):
        scores = 0.15 / 12 + 0.85 * scores @ transition_matrix
    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    result = page_rank(
        create_df(spark, edges, "source BIGINT, target BIGINT, weight BIGINT"),
        iterations,
    )
    assert_rows(result, enumerate(scores.tolist()))


def brute_force_removal_effects(
    journeys: list[tuple[list[str], bool]],
) -> dict[str, float]:
    """Compute removal effects by solving the Markov chain once for each removed state."""
    transitions = Counter(
        pair
        for path, converted in journeys
        for pair in zip([None, *path], [*path, converted])
    )
    states = [None, *sorted({state for path, _ in journeys for state in path})]
    out_counts = {
        state: sum(
            count for (source, _), count in transitions.items() if source == state
        )
        for state in states
    }

    def conversion_rate(included: list) -> float:
        probs = np.array(
            [
                [
                    transitions[source, target] / out_counts[source]
                    for target in included
                ]
                for source in included
            ]
        )
        return np.linalg.solve(
            np.eye(len(included)) - probs,
            [transitions[state, True] / out_counts[state] for state in included],
        )[0]

    return {
        removed: float(
            1
            - conversion_rate([s for s in states if s != removed])
            / conversion_rate(states)
        )
        for removed in states[1:]
    }


def visits(spark, journeys):
    rows = [
        (state, next_state, converted)
        for path, converted in journeys
        for state, next_state in zip(path, [*path[1:], None])
    ]
    return create_df(spark, rows, "state STRING, next_state STRING, success BOOLEAN")


def test_removal_effects_match_brute_force(spark):
    journeys = [
        ("aab", True),
        ("bca", False),
        ("d", False),
        *[("a", True), ("b", False), ("c", True), ("c", False)] * 30,
    ]
    result = removal_effects(visits(spark, journeys))
    assert_rows(result, brute_force_removal_effects(journeys).items())


def test_removal_effects_are_null_without_conversions(spark):
    assert_rows(
        removal_effects(visits(spark, [("ab", False)])), [("a", None), ("b", None)]
    )


def test_channel_journeys_end_at_first_install(spark, whole_or_split_keys):
    events = generate_edge_case_tables()["marketing_events"]
    valid_events = {
        row
        for row in events
        if row[0] not in (None, OPTED_OUT_DEVICE_ID) and 0 <= row[3] <= 4102444799999
    }
    journeys = []
    for device in {row[0] for row in valid_events}:
        device_events = [row[1:] for row in valid_events if row[0] == device]
        install_ms = min(
            (ms for step, _, ms in device_events if step == "INSTALL"), default=None
        )
        clicks = sorted(
            (ms, channel)
            for step, channel, ms in device_events
            if step == "CLICK" and channel is not None
        )
        if path := [
            channel for ms, channel in clicks if install_ms is None or ms <= install_ms
        ]:
            journeys.append((path, install_ms is not None))
    effects = brute_force_removal_effects(journeys)
    expected = [
        (channel, sum(channel in path for path, _ in journeys), effect)
        for channel, effect in effects.items()
    ]
    assert_rows(
        channel_removal_effects(create_df(spark, events, "marketing_events")), expected
    )
