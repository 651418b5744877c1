"""Near-duplicate pairs against exact Jaccard similarity computed by brute force."""

from __future__ import annotations

import itertools
import re

from codeledger.operators.similarity import similar_pairs

# Made-up descriptions: near copies, a reordering, a short text and unrelated text.
TEXTS = {
    "A1": "sterile wound dressing pad per square inch with adhesive border",
    "A2": "sterile wound dressing pad per square inch with adhesive borders",
    "A3": "sterile wound dressing pad per square inch with adhesive border",
    "B1": "powered wheelchair seat cushion for adult use per unit",
    "B2": "seat cushion powered wheelchair for adult use per unit",
    "C1": "two words",
    "D1": "lancet device reusable each",
}


def shingles(t):
    w = [x for x in re.split(r"[^a-z]+", t.lower()) if x]
    return {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}


def test_pairs_match_brute_force(spark):
    df = spark.createDataFrame([(1, k, v) for k, v in TEXTS.items()], "p int, code string, text string")
    got = {(r["key_a"], r["key_b"]): r["similarity"] for r in similar_pairs(df, ["p"], "code", "text", 0.6).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(TEXTS), 2):
        sa, sb = shingles(TEXTS[a]), shingles(TEXTS[b])
        if sa and sb:
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.6:
                want[(a, b)] = j
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_codes_with_one_text_are_compared_once(spark):
    """Each of 30 codes pairs with every other, and with the codes of the text that is nearly the same."""
    near = TEXTS["A1"] + " and pad"
    rows = [(1, f"A{i:03d}", TEXTS["A1"]) for i in range(30)] + [(1, "B1", near), (1, "A0005", near), (1, "Z1", "a b"), (1, "Z2", "a b"), (1, "Z3", None)]
    found = similar_pairs(spark.createDataFrame(rows, "p int, code string, text string"), ["p"], "code", "text", 0.7).collect()
    keys = sorted(code for _, code, text in rows if text and len(text) > 3)
    assert sorted((r["key_a"], r["key_b"]) for r in found) == list(itertools.combinations(keys, 2))
    assert sum(r["similarity"] == 1 for r in found) == 30 * 29 // 2 + 1
