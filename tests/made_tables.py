"""Small code-list tables written by hand; every code and text in them is made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from codeledger.schemas import INPUT_SCHEMAS
from codeledger.sources.sheets import ASC, HEADER_CHECKS, QUARTERLY


def delivery(release_id, kind=QUARTERLY, path=None, published=dt.date(2024, 1, 5), publisher=1, received=None):
    """A row of list_releases; deliveries arrive in the order of their ids unless ``received`` says otherwise."""
    when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=received or release_id)
    return (release_id, publisher, kind, path or f"file-{release_id}", published.replace(day=1), published, when, 1)


def sheet(kind, release_id, rows, first=2):
    """Sheet rows with their header in row 1; ``rows`` map column letters to cells."""
    header = dict(HEADER_CHECKS[kind])
    names = INPUT_SCHEMAS["anweb_sheet_rows" if kind == QUARTERLY else "asc_sheet_rows"].fieldNames()
    letters = [n.removeprefix("cell_").upper() for n in names if n.startswith("cell_")]
    own = [release_id] if kind == QUARTERLY else [release_id, "approved"]
    return [(*own, i, *[row.get(x) for x in letters]) for i, row in [(1, header), *enumerate(rows, first)]]


def layout(release_id, kind=QUARTERLY, columns=None):
    role = QUARTERLY if kind == QUARTERLY else "approved"
    return (release_id, release_id, "approved", role, 0, columns or ("A,D:AV" if kind == QUARTERLY else "A:B"), None)


def folder(spark, **tables) -> str:
    """Write the given tables, and all others empty, to a new folder."""
    path = tempfile.mkdtemp(prefix="run-")
    for name, schema in INPUT_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


__all__ = ["ASC", "QUARTERLY", "delivery", "folder", "layout", "sheet"]
