"""Graph walks against brute force on small hand-built graphs, loops included."""

from __future__ import annotations

from codeledger.operators.graphs import connected_components, follow_chains


def brute_chain(nxt, start):
    seen, cur, hops = {start}, start, 0
    while cur in nxt:
        cur = nxt[cur]
        hops += 1
        if cur in seen:
            return None, hops, True
        seen.add(cur)
    return cur, hops, False


def test_follow_chains_matches_brute_force(spark):
    nxt = {"A": "B", "B": "C", "C": "B", "D": "E", "E": "F", "G": "G", "H": "A", "I": "J", "J": "I", "K": "I"}
    df = spark.createDataFrame([(1, k, v) for k, v in nxt.items()], "p int, node string, next string")
    got = {r["node"]: (r["final_code"], r["hops"], r["in_cycle"]) for r in follow_chains(df, ["p"]).collect()}
    assert got == {k: brute_chain(nxt, k) for k in nxt}


def test_connected_components_smallest_member(spark):
    edges = [("B", "C"), ("C", "D"), ("X", "Y"), ("Z", "Z"), ("D", "A")]
    df = spark.createDataFrame([(1, a, b) for a, b in edges], "p int, src string, dst string")
    got = {r["node"]: r["label"] for r in connected_components(df, ["p"]).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "X": "X", "Y": "X", "Z": "Z"}


def test_long_path_and_long_loop_take_few_rounds(spark):
    """A path of 2,000 codes and a loop of 500 finish in about a dozen rounds."""
    path = spark.range(1, 2000).selectExpr("1 as p", "format_string('A%05d', id) as node", "format_string('A%05d', id + 1) as next")
    loop = spark.range(0, 500).selectExpr("1 as p", "format_string('B%05d', id) as node", "format_string('B%05d', (id + 1) % 500) as next")
    steps = path.unionByName(loop)
    rounds = []
    whole = type(steps).checkpoint

    def counted(self, *args, **kwargs):
        rounds.append(1)
        return whole(self, *args, **kwargs)

    type(steps).checkpoint = counted
    try:
        got = {r["node"]: (r["final_code"], r["hops"], r["in_cycle"]) for r in follow_chains(steps, ["p"]).collect()}
        walked = len(rounds)
        labels = connected_components(steps.withColumnsRenamed({"node": "src", "next": "dst"}), ["p"]).groupBy("label").count().collect()
    finally:
        type(steps).checkpoint = whole
    assert got["A00001"] == ("A02000", 1999, False) and got["A01999"] == ("A02000", 1, False)
    assert got["B00007"] == (None, 500, True) and len(got) == 2499
    assert {(r["label"], r["count"]) for r in labels} == {("A00001", 2000), ("B00000", 500)}
    assert walked <= 40 and len(rounds) - walked <= 16
