"""Compare the graph algorithms with brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from paytally.operators import joins, network
from tests.support.records import payment
from tests.support.results import values

START = datetime(2022, 10, 1)


def transfer(sender, receiver, minute=0, status="done"):
    timestamp = None if minute is None else START + timedelta(minutes=minute)
    return payment(
        account_number_from=sender,
        account_number_to=receiver,
        transaction_dt=timestamp,
        status=status,
    )


@pytest.fixture(params=["plain", "salted"])
def transfers(request, configure, monkeypatch):
    """Build a sparse random graph, a hub, a chain, an isolated cycle and rows to be filtered out."""
    if request.param == "salted":
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr(joins, "ROWS_PER_SHARE", 10)
    randrange = random.Random(2).randrange
    rows = [
        transfer(randrange(-2, 40), randrange(-2, 40), randrange(5)) for _ in range(60)
    ]
    rows += [transfer(-1, 5), transfer(-1, 100, 2), transfer(-1, 204)]
    rows += [transfer(100, leaf, leaf % 5) for leaf in range(101, 140)]
    rows += [transfer(*edge) for edge in pairwise(range(230, 200, -1))]
    rows += [
        transfer(2**63 - 1, -(2**63)),
        transfer(-(2**63), 2**63 - 1),
        transfer(300, 300),
    ]
    rows += [transfer(None, 301), transfer(302, None), transfer(100, 303, None)]
    return [*rows, *rows[:10], transfer(5, 100, status="Done")]


def get_completed_transfers(transfers):
    fields = "account_number_from", "account_number_to", "transaction_dt"
    return {
        tuple(row[name] for name in fields)
        for row in transfers
        if row["status"] == "done"
    }


def get_valid_account_pairs(transfers):
    return {
        row[:2]
        for row in get_completed_transfers(transfers)
        if not {None, -1} & set(row[:2])
    }


def test_connected_components_match_disjoint_set_union(make, transfers):
    components = []
    for pair in map(set, get_valid_account_pairs(transfers)):
        merged = pair.union(
            *[component for component in components if component & pair]
        )
        components = [component for component in components if not component & pair] + [
            merged
        ]

    expected = sorted(
        (account, min(component), len(component))
        for component in components
        for account in component
    )
    assert (
        values(network.find_connected_components(make.transactions(*transfers)))
        == expected
    )


def test_page_rank_matches_power_iteration(make, transfers):
    payers = defaultdict(set)
    payees = defaultdict(set)
    for sender, receiver in get_valid_account_pairs(transfers):
        if sender != receiver:
            payers[receiver].add(sender)
            payees[sender].add(receiver)
    accounts = sorted({*payers, *payees})
    ranks = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        contributions = dict.fromkeys(accounts, 0.0)
        for sender in accounts:
            for receiver in payees[sender] or accounts:
                contributions[receiver] += ranks[sender] / len(
                    payees[sender] or accounts
                )
        ranks = {
            account: 0.15 / len(accounts) + 0.85 * contributions[account]
            for account in accounts
        }

    assert values(network.compute_page_rank(make.transactions(*transfers))) == [
        (
            account,
            pytest.approx(ranks[account], rel=1e-9),
            len(payers[account]),
            len(payees[account]),
        )
        for account in accounts
    ]


def test_trace_money_matches_breadth_first_search(make, transfers):
    edges = {edge for edge in get_completed_transfers(transfers) if None not in edge}
    hops_by_arrival, frontier, hops = {}, {(-1, datetime.min)}, 0
    while frontier:
        hops += 1
        frontier = {
            (receiver, timestamp)
            for node, arrived_at in frontier
            for sender, receiver, timestamp in edges
            if sender == node and timestamp >= arrived_at
        } - hops_by_arrival.keys()
        hops_by_arrival |= dict.fromkeys(frontier, hops)

    expected = [
        (
            account,
            str(
                min(timestamp for node, timestamp in hops_by_arrival if node == account)
            ),
            min(
                length
                for (node, _), length in hops_by_arrival.items()
                if node == account
            ),
        )
        for account in sorted({node for node, _ in hops_by_arrival} - {-1})
    ]
    assert max(row[2] for row in expected) > 2
    assert values(network.trace_money(make.transactions(*transfers))) == expected


def test_shortest_path_can_differ_from_earliest_arrival_path(make):
    earlier_path = [transfer(-1, 1, 0), transfer(1, 2, 0)]
    df = make.transactions(*earlier_path, transfer(-1, 2, 9), transfer(2, 3, 5))
    assert values(network.trace_money(df)) == [
        (1, "2022-10-01 00:00:00", 1),
        (2, "2022-10-01 00:00:00", 1),
        (3, "2022-10-01 00:05:00", 3),
    ]
