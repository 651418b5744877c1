"""Changes between versions of a table and of a text."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache

import pytest

from codeledger.operators.changes import ChangesDontFitError, aligned, check_changes, version_changes
from codeledger.plans import code_dimension, reference
from codeledger.schemas import CODE_DIM_COLUMNS
from codeledger.sources.tables import CodeListTables, read_table


def test_changes_lead_from_the_old_to_the_new_version(spark):
    old = [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "x")] + [(i, "same") for i in range(100, 200)]
    new = [(1, "a"), (2, None), (2, None), (2, ""), (3, "C")] + [(i, "same") for i in range(100, 200)]
    frames = [spark.createDataFrame(rows, "id long, text string") for rows in (old, new)]
    changes = version_changes(*frames)
    want = Counter(new)
    want.subtract(old)
    assert {(r.id, r.text): r.copies_change for r in changes.collect()} == {k: n for k, n in want.items() if n}
    check_changes(*frames, changes)
    with pytest.raises(ChangesDontFitError):
        check_changes(*frames, changes.where("text != 'C'"))
    assert version_changes(frames[0], frames[0]).count() == 0


def test_a_merge_publishes_its_changes(spark, tiny):
    changes = code_dimension.published_version_changes(spark, tiny).collect()
    for name in code_dimension.TARGETS:
        table = read_table(spark, tiny, f"code_dim_{name}")
        old = Counter(tuple(r) for r in table.collect())
        new = Counter(tuple(r) for r in code_dimension.merge_into_dimension(table, code_dimension.code_dimension_feed_of(CodeListTables(spark, tiny))).collect())
        own = {tuple(r[c] for c in CODE_DIM_COLUMNS): r.copies_change for r in changes if r.target == name}
        assert own == {row: new[row] - old[row] for row in old | new if new[row] != old[row]}


def common(a: tuple, b: tuple) -> int:
    @cache
    def longest(i: int, j: int) -> int:
        if i == len(a) or j == len(b):
            return 0
        return 1 + longest(i + 1, j + 1) if a[i] == b[j] else max(longest(i + 1, j), longest(i, j + 1))

    return longest(0, 0)


def test_alignments_are_longest_and_read_as_both_texts():
    rng = random.Random(4)
    for _ in range(500):
        a, b = (tuple(rng.choice("abcd") for _ in range(rng.randrange(9))) for _ in range(2))
        found = aligned(list(a), list(b))
        assert tuple(w for k, w in found if k != "+") == a and tuple(w for k, w in found if k != "-") == b
        assert sum(k == " " for k, _ in found) == common(a, b)


def test_word_changes_of_descriptions(spark, sf001):
    """Changed texts only, each compared with the publisher's month before."""
    releases = {r.release_id: r for r in read_table(spark, sf001, "list_releases").collect()}
    months, texts = {}, {}
    for r in reference.full_long_descriptions(spark, sf001).collect():
        rel = releases[r.release_id]
        months.setdefault(rel.publisher_id, set()).add(rel.release_month)
        if r.hcpcs_code is not None and r.full_description is not None:
            texts.setdefault((rel.publisher_id, rel.release_month, r.hcpcs_code), set()).add(r.full_description)
    want = {}
    for (publisher, month, code), new in texts.items():
        old = texts.get((publisher, max((m for m in months[publisher] if m < month), default=None), code), set())
        if len(new) == len(old) == 1 and (pair := (*[tuple(min(t).split()) for t in (old, new)],)) and pair[0] != pair[1]:
            kept = common(*pair)
            want[publisher, month, code] = (kept, len(pair[0]) - kept, len(pair[1]) - kept)
    found = {tuple(r[:3]): tuple(r[3:6]) for r in reference.description_word_changes(spark, sf001).collect()}
    assert want and found == want
