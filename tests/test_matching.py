"""Backfills, code consensus, column drift, code repair, search and claims, each against a plain version over the same rows."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
from compare import diff, normalize

from codeledger.plans import claims, code_dimension, history, lists, matching, reference
from codeledger.schemas import QUARTERLY_SHEET_NAMES
from codeledger.sources.tables import CodeListTables, read_table


@pytest.fixture(scope="module")
def rows(spark, tiny):
    """The quarterly list's rows, each with its release."""
    releases = {r.release_id: r for r in read_table(spark, tiny, "list_releases").collect()}
    return [(r, releases[r.release_id]) for r in lists.build_quarterly_list(CodeListTables(spark, tiny)).collect()]


def same(df, want):
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert want and normalize(got) == normalize(want), diff(got, want)


def test_a_backfill_equals_its_merges_one_by_one(spark, tiny, rows):
    keyed, others, user = {}, [], code_dimension.CODE_DIM_USER_PREFIX + "etl"
    for publisher, day in sorted({(r.publisher_id, rel.published_on) for r, rel in rows}):
        year = str(day.year + (day.month >= 8))
        feed = {(r.hcpcs_code, r.short_description, "Y" if r.asc_grp == "YY" else None, r.asc_dt, r.term_dt, r.add_dt, r.act_eff_dt)
                for r, rel in rows if r.publisher_id == publisher and rel.published_on <= day and r.clndr_hcpcs_yr_num == year}
        run = defaultdict(list)
        for code, text, group, start, end, added, _ in feed:
            if None in (code, text, start, added):
                others.append((publisher, code, text, group, start, end, added, day, user))
            else:
                run[publisher, code, text, start, added].append(((group or "", end or dt.date.min), group, end))
        keyed |= {key: (*max(found)[1:], day) for key, found in run.items()}
    want = others + [(p, c, t, g, s, e, a, day, user) for (p, c, t, s, a), (g, e, day) in keyed.items()]
    same(code_dimension.backfill_code_dimension(spark, tiny), want)
    same(code_dimension.backfill_code_dimension(spark, tiny), want)


def current(rows):
    """Each publisher's rows of its latest publication up to the reference's date."""
    latest = {}
    for r, rel in rows:
        if rel.published_on <= reference.AS_OF:
            latest[r.publisher_id] = max(latest.get(r.publisher_id, dt.date.min), rel.published_on)
    return [r for r, rel in rows if latest.get(r.publisher_id) == rel.published_on and r.hcpcs_code is not None]


def test_most_publishers_decide_the_master_list(spark, tiny, rows):
    by_code = defaultdict(lambda: defaultdict(set))
    for r in current(rows):
        for i, value in enumerate((r.short_description, "Y" if r.asc_grp == "YY" else None, r.asc_dt, r.term_dt, r.add_dt)):
            by_code[r.hcpcs_code][i].add((r.publisher_id, value))
    names, want = ["hcpcs_description", "hcpcs_group", "hcpcs_group_begin_dt", "hcpcs_group_end_dt", "added_to_file_date"], []
    for code, attributes in by_code.items():
        publishers, won, contested = len({p for p, _ in attributes[0]}), [], []
        for i, name in enumerate(names):
            votes = Counter(v for _, v in attributes[i])
            best = min(votes, key=lambda v: (-votes[v], v is None, str(v)))
            won.append(best)
            contested += [name] if votes[best] < publishers else []
        want.append((code, publishers, *won, tuple(sorted(contested))))
    same(reference.master_code_list(spark, tiny), want)


def test_drift_compares_each_month_with_the_one_before(spark, tiny, rows):
    months = defaultdict(set)
    for r, rel in rows:
        months[r.publisher_id, rel.release_month].add(tuple(r[n] for n in QUARTERLY_SHEET_NAMES))
    want, before = [], {}
    for publisher, month in sorted(months):
        new, old = months[publisher, month], months.get((publisher, before.get(publisher)))
        for i, name in enumerate(QUARTERLY_SHEET_NAMES if old else []):
            a, b = (Counter(row[i] for row in side) for side in (new, old))
            distance = sum(abs(a[v] / len(new) - b[v] / len(old)) for v in a | b) / 2
            want.append((publisher, month, name, before[publisher], distance, a[None] / len(new), b[None] / len(old)))
        before[publisher] = month
    got = {tuple(r[:4]): r[4:] for r in history.release_column_drift(spark, tiny).collect()}
    assert len(got) == len(want) > 0
    assert all(abs(x - y) < 2e-6 for w in want for x, y in zip(got[w[:4]], w[4:], strict=True))


def test_the_best_specific_codes_by_their_scores(spark, tiny, rows):
    texts, items, ended = defaultdict(set), set(), set()
    for r in current(rows):
        if r.hcpcs_code == matching.CATCH_ALL:
            items |= {(r.publisher_id, r.long_description)} - {(r.publisher_id, None)}
        elif r.term_dt and r.term_dt < reference.AS_OF:
            ended.add((r.publisher_id, r.hcpcs_code))
        if r.hcpcs_code != matching.CATCH_ALL and r.long_description:
            texts[r.publisher_id, r.hcpcs_code].add(r.long_description)
    split = {k: Counter(w for t in v for w in re.findall(r"[^\W_]+", t.lower())) for k, v in texts.items() if k not in ended}
    want = []
    for publisher, item in items:
        own = {code: c for (p, code), c in split.items() if p == publisher and c}
        mean, scores = sum(c.total() for c in own.values()) / len(own), Counter()
        for word in set(re.findall(r"[^\W_]+", item.lower())):
            d = sum(word in c for c in own.values())
            for code, c in own.items():
                if c[word]:
                    scores[code] += math.log(1 + (len(own) - d + 0.5) / (d + 0.5)) * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * c.total() / mean)
        best = sorted((-round(s, 6), code) for code, s in scores.items())[:3]
        want += [(publisher, item, i + 1, code, -s) for i, (s, code) in enumerate(best)]
    same(matching.specific_codes_for_catch_all(spark, tiny), want)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, old = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(old[j + 1] + 1, row[j] + 1, old[j] + (x != y)))
    return row[-1]


def test_all_known_codes_at_the_smallest_distance_are_found(spark):
    """Codes made up for this test: damaged, longer, shorter, empty and far ones."""
    known, unknown = ["A1001", "A1002", "B1001", "A10", "", "1001A", "A1001 "], ["A1003", "A101", "XA1001", "Z9999", "a1001", "1A001", "A", "A1001  "]
    found = matching.nearest_codes(spark.createDataFrame([(c,) for c in unknown], "hcpcs_code string"), spark.createDataFrame([(c,) for c in known], "hcpc string"))
    best = {u: min(edits(u, k) for k in known) for u in unknown}
    same(found, [(u, k, best[u]) for u in unknown for k in known if best[u] <= 2 and edits(u, k) == best[u]])


def test_repairs_prefer_near_codes_with_like_descriptions(spark, tiny):
    orphans = {(r.publisher_id, r.hcpcs_code) for r in history.orphan_codes(spark, tiny).collect()}
    known = {r.hcpc for r in read_table(spark, tiny, "hcpcs_codes").collect()}
    found = {(r.publisher_id, r.hcpcs_code): r for r in matching.code_repair_suggestions(spark, tiny).collect()}
    assert set(found) == orphans
    for (_, code), r in found.items():
        best = min(edits(code, k) for k in known)
        assert r.distance == (best if best <= 2 else None) and (r.suggested_code is None) == (best > 2)
        assert r.suggested_code is None or edits(code, r.suggested_code) == best and 0 <= r.similarity <= 1


def test_claims_by_the_state_of_their_code_on_the_day(spark):
    """Claims made up for this test, on the edges of approvals."""
    day = dt.date.fromisoformat
    approvals = [
        (1, "A1", "Y", day("2020-01-10"), day("2021-03-05"), None),
        (1, "A1", "Y", day("2022-01-01"), None, day("2022-06-01")),
        (1, "A1", "N", day("2019-01-01"), None, None),
        (1, "A1", "Y", None, None, None),
    ]
    target = spark.createDataFrame([(p, c, i, s, e, None, x, None, None, None, None) for p, c, i, s, e, x in approvals], code_dimension.INPUT_SCHEMAS["asc_hcpcs_target"])
    days = {"2020-01-09": "not_approved", "2020-01-10": "approved", "2021-03-05": "approved", "2021-03-06": "not_approved", "2022-05-31": "approved", "2022-06-01": "excluded"}
    made = [(1, "A1", day(d), 2.0) for d in days] * 2 + [(2, "A1", day("2020-05-05"), None)]
    want = Counter((1, "A1", int(d[:4]), s) for d in days for s in [days[d]])
    found = claims.claim_statuses(spark.createDataFrame(made, "publisher_id long, hcpcs_code string, service_date date, amount double"), target)
    same(found, [(*k, 2 * n, 4.0 * n) for k, n in want.items()] + [(2, "A1", 2020, "not_approved", 1, 0.0)])
    assert claims.claim_statuses(spark.createDataFrame([], "publisher_id long, hcpcs_code string, service_date date, amount double"), target).count() == 0
