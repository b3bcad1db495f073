from granary.operators.graph import area_ancestry, supersession_chains


def brute_force(edges):
    out = {}
    starts = {s for s, _ in edges}
    for s in starts:
        depth, frontier, seen = 1, {d for a, d in edges if a == s}, set()
        while frontier:
            nxt = set()
            for n in frontier:
                if n not in seen:
                    seen.add(n)
                    out[(s, n)] = depth
                    nxt |= {d for a, d in edges if a == n}
            frontier = nxt - seen
            depth += 1
    return out


def test_area_ancestry_with_missing_parent_and_cycle(spark):
    # Made-up hierarchy: 4 -> 3 -> 2 -> 1, 5 -> 99 (no such area), 6 <-> 7.
    areas = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6)], "area_id bigint, parent_id bigint"
    )
    got = {(r["area_id"], r["ancestor_id"]): r["depth"] for r in area_ancestry(areas).collect()}
    edges = [(a, p) for a, p in [(2, 1), (3, 2), (4, 3), (5, 99), (6, 7), (7, 6)]]
    assert got == brute_force(edges)
    assert got[(4, 1)] == 3 and got[(5, 99)] == 1 and got[(6, 6)] == 2


def test_supersession_chains_branching_and_repeats(spark):
    files = spark.createDataFrame(
        [("c", "b"), ("c", "x"), ("b", "a"), ("b", "a"), ("a", None), ("d", "c"), ("e", "f"), ("f", "e")],
        "file_name string, supersedes string",
    )
    got = {(r["file_name"], r["replaced"]): r["depth"] for r in supersession_chains(files).collect()}
    edges = {("c", "b"), ("c", "x"), ("b", "a"), ("d", "c"), ("e", "f"), ("f", "e")}
    assert got == brute_force(sorted(edges))
    assert got[("d", "a")] == 3
