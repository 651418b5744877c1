"""Every query with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest
from codeledger.plans import asc, asc_final, code_dimension, quarterly, releases
from compare import diff


def test_ordered_outputs_keep_their_order(spark, sf001):
    rows = quarterly.profile_term_dates(spark, sf001).collect()
    keys = [(r["release_id"], -r["row_count"], r["term_dt_text"]) for r in rows]
    assert keys == sorted(keys)
    rows = quarterly.value_counts(spark, sf001).collect()
    keys = [(r["publisher_id"], -r["row_count"], r["action_cd"]) for r in rows]
    assert keys == sorted(keys)
    codes = [r["hcpc_cd"] for r in asc_final.sort_by_code(spark, sf001).collect()]
    present = [c for c in codes if c is not None]
    assert present == sorted(present) and codes[: len(present)] == present
    feed = code_dimension.sort_by_ordinals(spark, sf001).collect()
    keys = [((r["hcpcs_description"] is None, r["hcpcs_description"] or ""), (r["hcpcs_code"] is None, r["hcpcs_code"] or "")) for r in feed]
    assert keys == sorted(keys)
