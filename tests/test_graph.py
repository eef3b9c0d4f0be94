"""Graph and similarity operators against direct computations."""

import os

import numpy as np
import pytest

from linkledger.plans import graph, mentions
from tests.compare import duck
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small_graph():
    root = os.path.join(data_root(), "sf0.001")
    pairs = duck(root).execute(mentions.DRUG_JOURNAL_PAIRS_SQL).fetchall()
    nodes = sorted({("drug", d) for d, _, _ in pairs} | {("journal", j) for _, j, _ in pairs})
    idx = {v: i for i, v in enumerate(nodes)}
    adj = [set() for _ in nodes]
    for d, j, _ in pairs:
        a, b = idx[("drug", d)], idx[("journal", j)]
        adj[a].add(b)
        adj[b].add(a)
    return root, nodes, adj


def test_components(spark, small_graph):
    root, nodes, adj = small_graph
    want = {}
    for s in range(len(nodes)):
        if nodes[s] in want:
            continue
        seen, stack = {s}, [s]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        label = min(nodes[v][1] for v in seen if nodes[v][0] == "journal")
        want.update({nodes[v]: label for v in seen})
    got = {(r.type, r.name): r.component
           for r in graph.drug_journal_components_report(spark, root).collect()}
    assert got == want


def test_pagerank_solves_the_linear_system(spark, small_graph):
    root, nodes, adj = small_graph
    n = len(nodes)
    m = np.zeros((n, n))
    for u in range(n):
        for w in adj[u]:
            m[w, u] = 1.0 / len(adj[u])
    want = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = {(r.type, r.name): r.pagerank
           for r in graph.drug_journal_pagerank_report(spark, root).collect()}
    assert len(got) == n
    assert max(abs(got[nodes[i]] - want[i]) / want[i] for i in range(n)) < 1e-8


def test_approximate_similarity_misses_no_pair(spark):
    root = os.path.join(data_root(), "sf0.01")
    exact = {(a, b): j for a, b, _, j in duck(root).execute(
        graph.JOURNAL_SIMILARITY_SQL.replace(">= 0.5", ">= 0.0")).fetchall()}
    got = {(r.journal_a, r.journal_b): r.jaccard_estimate
           for r in graph.approx_journal_similarity_report(spark, root).collect()}
    assert all(k in got for k, v in exact.items() if v >= 0.6)
    assert all(exact.get(k, 0.0) >= 0.4 and abs(exact[k] - v) <= 0.1 for k, v in got.items())


def test_long_chain_is_one_component(spark):
    from linkledger.operators.graph import component_labels, undirected
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame([*zip(order, order[1:]), (1000, 1001)], "src long, dst long")
    got = {r.node: r.label for r in component_labels(undirected(links)).collect()}
    assert got == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000}


def test_empty_graph(spark):
    from linkledger.schemas import EDGES
    edges = spark.createDataFrame([], EDGES).select("drug", "journal")
    assert graph.drug_journal_pagerank(edges).count() == 0
    assert graph.drug_journal_components(edges).count() == 0
