"""A local session without any preset Spark settings runs jobs that write."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

from tests.made_tables import QUARTERLY, delivery, folder, layout, sheet


def test_a_merge_runs_without_preset_settings(spark, tmp_path):
    root = folder(spark, list_releases=[delivery(1)], sheet_layouts=[layout(1)], anweb_sheet_rows=sheet(QUARTERLY, 1, [{"A": "A1001"}]))
    job = f"""
        from codeledger.plans import asc_final, quarterly
        from codeledger.session import local_session, shared_dir

        spark = local_session(cores=2)
        assert spark.conf.get("spark.checkpoint.dir", None) is None
        print("codes", quarterly.quarterly_list(spark, {root!r}).count())
        place = shared_dir(spark)
        asc_final.merge_asc_final(spark, {root!r}).collect()
        print("same place", place == shared_dir(spark))
    """
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(job)], env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)}, capture_output=True, text=True, timeout=600)
    assert done.stdout.split("\n")[:2] == ["codes 1", "same place True"], done.stderr[-2000:]
