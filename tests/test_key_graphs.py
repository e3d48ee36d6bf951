from __future__ import annotations

import random
from collections import Counter

from cellframe.operators.key_graphs import (
    find_connected_components,
    resolve_key_changes,
)
from tests.comparing import sort_rows, rows


def test_resolved_key_chains_of_any_length_match_sequential_traversal(
    frame, either_size
):
    rng = random.Random(2)
    key_map = {f"chain {n}": f"chain {n + 1}" for n in range(300)}
    key_map |= {f"ring {n}": f"ring {(n + 1) % 70}" for n in range(70)}
    key_map |= {f"merged {n}": "chain 5" for n in range(200)}
    key_map |= {f"random {n}": f"random {rng.randrange(230)}" for n in range(200)}
    key_map |= {"self": "self", "into the ring": "ring 3"}
    superseded = [(old_key, "nowhere") for old_key in list(key_map)[::9]]
    changes = [
        (n, *edge)
        for n, edge in enumerate(
            [*superseded, *key_map.items(), ("chain 1", ""), (None, "x")]
        )
    ]

    def traverse_chain(key):
        for hops in range(len(key_map) + 1):
            if key not in key_map:
                return key, hops, False
            key = key_map[key]
        return None, None, True

    resolved_df = resolve_key_changes(
        frame(changes, "change_id BIGINT, old_key STRING, new_key STRING")
    )
    assert rows(resolved_df) == sort_rows(
        (old_key, *traverse_chain(old_key)) for old_key in key_map
    )


def test_connected_components_match_union_find(frame, either_size):
    rng = random.Random(4)
    path = rng.sample(range(60), 60)
    links = [
        (member, f"path {n + step}") for n, member in enumerate(path) for step in (0, 1)
    ]
    links += [(member, "hub") for member in range(100, 250)]
    links += [
        (rng.randrange(240, 400), rng.choice([None, f"random {rng.randrange(90)}"]))
        for _ in range(300)
    ]

    components = {member: {member} for member, _ in links}
    for link in {link for _, link in links if link}:
        merged = set().union(
            *(
                components[member]
                for member, member_link in links
                if member_link == link
            )
        )
        components |= dict.fromkeys(merged, merged)
    assert (
        max(Counter(min(component) for component in components.values()).values())
        >= 150
    )

    result_df = find_connected_components(frame(links, "member BIGINT, link STRING"))
    assert rows(result_df) == sort_rows(
        (member, min(component), len(component))
        for member, component in components.items()
    )
