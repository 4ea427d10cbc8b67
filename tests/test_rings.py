"""Connected components and fraud rings against a plain search."""

import os
import random

import pytest

from bizlens.operators.graph import connected_components
from bizlens.plans import rings
from bizlens.sources import read_table


def reachable(links):
    """Smallest reachable node of every node, by following links."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


def graphs():
    draw = random.Random(3)
    name = lambda k: f"n{k}"
    chain = draw.sample(range(60), 60)
    return {
        "random": [(name(draw.randrange(90)), name(draw.randrange(90))) for _ in range(60)],
        "chain": [(name(a), name(b)) for a, b in zip(chain, chain[1:])],
        "busy node": [(name(50), name(k)) for k in range(100)] * 2,
        "alone": [("x", "x")],
        "empty": [],
    }


@pytest.mark.parametrize("kind", graphs())
def test_components_equal_plain_search(spark, kind):
    links = graphs()[kind]
    table = spark.createDataFrame([*links, (None, "z"), ("z", None)], "a string, b string")
    got = connected_components(table, "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == reachable(links)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_rings_hold_all_fraudulent_payments(spark, tmp_path, where):
    data = os.path.join(os.environ["TEST_DATA_DIR"], where)
    got = {r.ring_id: r for r in rings.fraud_ring_job(spark, data, str(tmp_path)).collect()}
    paid = {r.transaction_id: r for r in read_table(spark, data, "payments").collect()
            if r.is_fraud == 1 and r.transaction_type == "P2P"}.values()
    ring_of = reachable([(r.sender_id, r.receiver_id) for r in paid])
    assert {r.account: r.ring_id for r in spark.read.parquet(f"{tmp_path}/accounts").collect()} == ring_of
    assert set(got) == set(ring_of.values())
    for ring, row in got.items():
        own = [r for r in paid if ring_of[r.sender_id] == ring]
        assert (row.accounts, row.payments) == (list(ring_of.values()).count(ring), len(own))
        assert row.amount == pytest.approx(sum(r.amount for r in own))
        assert (row.first_seen, row.last_seen) == (min(r.timestamp for r in own), max(r.timestamp for r in own))
