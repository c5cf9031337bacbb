"""Graph algorithms over completed transfers between accounts.

Each algorithm iterates over joins and aggregations. Partial aggregation handles accounts with a
high in-degree, and salted joins handle those with a high out-degree. Every iteration is
checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from paytally.operators.joins import join_lookup, repeated_join
from paytally.schemas import DONE, TEST_ACCOUNT
from paytally.storage.shared import checkpoint_reliably, scratch_tables

_ACCOUNT = "account_number"
_DEGREES = ["payer_count", "payee_count"]


def _select_transfers(transactions: DataFrame) -> DataFrame:
    return (
        transactions.filter(col("status") == DONE)
        .withColumnsRenamed(
            {"account_number_from": "sender", "account_number_to": "receiver"}
        )
        .select("sender", "receiver", "transaction_dt")
    )


def _select_real_account_pairs(transactions: DataFrame) -> DataFrame:
    is_non_test_pair = (col("sender") != TEST_ACCOUNT) & (
        col("receiver") != TEST_ACCOUNT
    )
    return (
        _select_transfers(transactions)
        .filter(is_non_test_pair)
        .select("sender", "receiver")
    )


def _to_undirected_edges(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.columns
    return pairs.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    ).distinct()


def _choose_groups(edges: DataFrame, iteration: int) -> DataFrame:
    # Label each node with its lowest-hash neighbour, which merges the leaves of a star in one
    # iteration. On odd iterations the node itself is also a candidate; otherwise the endpoints
    # of an isolated edge would swap labels forever.
    neighbours = edges.select(
        stack(lit(2), "low", "high", "high", "low").alias("node", "group")
    )
    group = col("group")
    if iteration % 2:
        node_has_lower_hash = xxhash64(lit(iteration), "node") < xxhash64(
            lit(iteration), group
        )
        group = when(node_has_lower_hash, col("node")).otherwise(group)
    return neighbours.groupBy("node").agg(
        min_by(group, xxhash64(lit(iteration), group)).alias("group")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = join_lookup(
            edges, mapping.toDF(endpoint, f"{endpoint}_group"), [endpoint]
        )
    cross_group_edges = edges.filter(col("low_group") != col("high_group"))
    return _to_undirected_edges(cross_group_edges.select("low_group", "high_group"))


def _compose_group_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    joined = join_lookup(
        mapping, next_mapping.toDF("group", "later_group"), ["group"], "left"
    )
    return joined.select("node", coalesce("later_group", "group").alias("group"))


def find_connected_components(transactions: DataFrame) -> DataFrame:
    """Label each account with its connected component's ID (smallest account number) and size.

    Apply randomised contraction until no edges remain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). The graph shrinks geometrically, so even a
    long chain takes a logarithmic number of iterations.
    """
    with scratch_tables(transactions.sparkSession) as materialize:
        edges = materialize(
            _to_undirected_edges(_select_real_account_pairs(transactions))
        )
        mappings = []
        for iteration in count():
            mappings.append(materialize(_choose_groups(edges, iteration)))
            edges = materialize(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break

        membership = mappings.pop()
        for mapping in reversed(mappings):
            membership = materialize(_compose_group_mappings(mapping, membership))
        components = membership.groupBy("group").agg(
            F.min("node").alias("component_id"), F.count("*").alias("component_size")
        )
        labelled = join_lookup(membership, materialize(components), ["group"]).drop(
            "group"
        )
        return checkpoint_reliably(labelled.withColumnRenamed("node", _ACCOUNT))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = stack(lit(2), "sender", lit(True), "receiver", lit(False))
    is_sender = col("pays")
    return (
        edges.select(endpoints.alias(_ACCOUNT, "pays"))
        .groupBy(_ACCOUNT)
        .agg(
            count_if(~is_sender).alias("payer_count"),
            count_if(is_sender).alias("payee_count"),
        )
    )


def compute_page_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and the payer and payee counts of each account in the graph.

    Edges are distinct (sender, receiver) pairs, excluding self-loops and the test account.
    Dangling nodes (no outgoing edges) distribute their score evenly across all accounts.
    """
    pairs = _select_real_account_pairs(transactions)
    edges = checkpoint_reliably(
        pairs.filter(col("sender") != col("receiver")).distinct()
    )
    accounts = checkpoint_reliably(_compute_degrees(edges))
    is_dangling = col("payee_count") == 0
    num_accounts = accounts.count()
    scores = accounts.select(
        _ACCOUNT, lit(1 / max(num_accounts, 1)).alias("score"), *_DEGREES
    )
    if not num_accounts:
        return scores

    contribution = (col("score") / col("payee_count")).alias("share")
    with repeated_join(edges, ["sender"]) as join_edges:
        for _ in range(iterations):
            contributions = scores.filter(~is_dangling).select(
                col(_ACCOUNT).alias("sender"), contribution
            )
            received = join_edges(contributions).select(
                col("receiver").alias(_ACCOUNT), "share"
            )
            dangling_mass = scores.filter(is_dangling).select(F.sum("score")).scalar()
            incoming_score = (
                zeroifnull(F.sum("share")) + zeroifnull(dangling_mass) / num_accounts
            )
            score = ((1 - damping) / num_accounts + damping * incoming_score).alias(
                "score"
            )
            scores = checkpoint_reliably(
                accounts.unionByName(received, allowMissingColumns=True)
                .groupBy(_ACCOUNT)
                .agg(score, *[F.max(degree).alias(degree) for degree in _DEGREES])
            )
    return scores


def _select_arrivals(transfers: DataFrame, hops: int) -> DataFrame:
    arrival = struct("transaction_dt", lit(hops).alias("hops")).alias("earliest")
    return transfers.select(
        col("receiver").alias(_ACCOUNT), arrival, lit(hops).alias("min_hops")
    )


def _best(arrivals: DataFrame) -> DataFrame:
    min_exprs = [F.min(name).alias(name) for name in ("earliest", "min_hops")]
    return checkpoint_reliably(arrivals.groupBy(_ACCOUNT).agg(*min_exprs))


def trace_money(transactions: DataFrame, source: int = TEST_ACCOUNT) -> DataFrame:
    """Find accounts reachable from ``source``, with earliest arrival time and minimum hop count.

    Timestamps along a path must be non-decreasing. Iteration n finds each account's earliest
    arrival within n hops, expanding only accounts whose arrival the previous iteration improved.
    """
    sender = col("sender")
    receiver = col("receiver")
    first_reached = col("earliest.transaction_dt").alias("first_reached")
    transfers = (
        _select_transfers(transactions)
        .dropna()
        .filter((receiver != sender) & (receiver != source))
    )

    reached = _best(_select_arrivals(transfers.filter(sender == source), 1))
    with repeated_join(
        transfers.filter(sender != source).distinct(), ["sender"]
    ) as join_transfers:
        for hops in count(1):
            frontier = reached.filter(col("earliest.hops") == hops)
            if frontier.isEmpty():
                break
            outgoing = join_transfers(
                frontier.select(col(_ACCOUNT).alias("sender"), first_reached)
            )
            eligible_transfers = outgoing.filter(
                col("transaction_dt") >= col("first_reached")
            )
            reached = _best(
                reached.unionByName(_select_arrivals(eligible_transfers, hops + 1))
            )
    return reached.select(_ACCOUNT, first_reached, "min_hops")
