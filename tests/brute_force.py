"""Brute-force plain-Python versions of the graph algorithms, used to check the jobs."""

from __future__ import annotations

from collections import defaultdict


def weak_components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def strong_components(vertices, edges):
    """Tarjan's algorithm, iterative; labels are the lowest member id."""
    adj = defaultdict(list)
    for s, d in edges:
        adj[s].append(d)
    index, low, on_stack, stack, label = {}, {}, set(), [], {}
    counter = 0
    for root in vertices:
        if root in index:
            continue
        work = [(root, iter(adj[root]))]
        index[root] = low[root] = counter
        counter += 1
        stack.append(root)
        on_stack.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter
                    counter += 1
                    stack.append(w)
                    on_stack.add(w)
                    work.append((w, iter(adj[w])))
                    advanced = True
                    break
                if w in on_stack:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on_stack.discard(w)
                    members.append(w)
                    if w == v:
                        break
                m = min(members)
                for w in members:
                    label[w] = m
    return label


def delta_pagerank(vertices, edges, tol=1e-4, reset=0.15):
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    rank = {v: reset for v in vertices}
    delta = {v: reset for v in vertices}
    while True:
        senders = {v: d for v, d in delta.items() if d > tol and out[v] > 0}
        if not senders:
            return rank
        incoming = defaultdict(float)
        for s, d in edges:
            if s in senders:
                incoming[d] += senders[s] / out[s]
        delta = {v: (1 - reset) * x for v, x in incoming.items()}
        for v, x in delta.items():
            rank[v] += x


def exact_pagerank(vertices, edges, reset=0.15, rounds=400):
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    rank = {v: reset for v in vertices}
    for _ in range(rounds):
        nxt = {v: reset for v in vertices}
        for s, d in edges:
            nxt[d] += (1 - reset) * rank[s] / out[s]
        rank = nxt
    return rank
