"""Declared schemas, column lists and the fixed values the jobs stamp.

Every table is read with its schema declared here, so no job depends on
type inference and codes such as ``00100`` stay text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(spec: str) -> StructType:
    """Build a flat, all-nullable struct from ``name type, name type`` text."""
    kinds = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "date": DateType(),
        "timestamp_ntz": TimestampNTZType(),
        "boolean": BooleanType(),
    }
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# Letters of the stored quarterly sheet columns, A to AV.
QUARTERLY_SHEET_LETTERS = [chr(c) for c in range(ord("A"), ord("Z") + 1)] + [
    "A" + chr(c) for c in range(ord("A"), ord("V") + 1)
]
ASC_SHEET_LETTERS = ["A", "B", "C"]

INPUT_SCHEMAS = {
    "list_releases": _struct(
        "release_id bigint, publisher_id bigint, list_kind string, file_path string, "
        "release_month date, published_on date, received_at timestamp_ntz, file_bytes bigint"
    ),
    "sheet_layouts": _struct(
        "layout_id bigint, release_id bigint, sheet_name string, sheet_role string, "
        "header_row int, use_columns string, row_cap int"
    ),
    "asc_sheet_rows": _struct(
        "release_id bigint, sheet_name string, sheet_row int, cell_a string, cell_b string, cell_c string"
    ),
    "anweb_sheet_rows": _struct(
        "release_id bigint, sheet_row int, "
        + ", ".join(f"cell_{x.lower()} string" for x in QUARTERLY_SHEET_LETTERS)
    ),
    "hcpcs_codes": _struct("hcpc string, descriptor string"),
    "asc_hcpcs_target": _struct(
        "publisher_id bigint, hcpc_cd string, hcpc_grp1_ind string, hcpc_grp1_eff_dt date, "
        "hcpc_grp1_end_dt date, hcpc_grp2_ind string, hcpc_grp2_eff_dt date, hcpc_grp2_end_dt date, "
        "hcpc_grp3_ind string, hcpc_grp3_eff_dt date, hcpc_grp3_end_dt date"
    ),
    "code_dim_main": _struct(
        "publisher_id bigint, hcpcs_code string, hcpcs_description string, hcpcs_group string, "
        "hcpcs_group_begin_dt date, hcpcs_group_end_dt date, added_to_file_date date, "
        "last_edit_date date, user_id string"
    ),
    "load_runs": _struct(
        "run_id bigint, release_id bigint, job_name string, event string, event_at timestamp_ntz"
    ),
    "archive_layouts": _struct("archive_id bigint, publisher_id bigint, published_on date, header_row int, use_columns string"),
    # Archived sheets reach one column further than today's.
    "archive_sheet_rows": _struct(
        "archive_id bigint, sheet_row int, " + ", ".join(f"cell_{x.lower()} string" for x in [*QUARTERLY_SHEET_LETTERS, "AW"])
    ),
}
INPUT_SCHEMAS["code_dim_mirror"] = INPUT_SCHEMAS["code_dim_main"]

# Names given by position to the 46 selected quarterly columns (A, D..AV).
QUARTERLY_SHEET_NAMES = (
    ["hcpcs_code", "long_description", "short_description"]
    + [f"price{i}" for i in range(1, 5)]
    + ["mult_pi"]
    + [f"cim{i}" for i in range(1, 4)]
    + [f"mcm{i}" for i in range(1, 4)]
    + ["statute"]
    + [f"labcert{i}" for i in range(1, 9)]
    + [f"xref{i}" for i in range(1, 6)]
    + ["cov", "asc_grp", "asc_dt", "opps", "opps_pi", "opps_dt", "procnote", "betos"]
    + [f"tos{i}" for i in range(1, 6)]
    + ["anest_bu", "add_dt", "act_eff_dt", "term_dt", "action_cd"]
)

# The packed yyyymmdd date columns of the quarterly list, with their sheet letters.
QUARTERLY_DATE_COLUMNS = ["asc_dt", "opps_dt", "add_dt", "act_eff_dt", "term_dt"]
QUARTERLY_DATE_LETTERS = {"asc_dt": "AG", "opps_dt": "AJ", "add_dt": "AS", "act_eff_dt": "AT", "term_dt": "AU"}

# The 47-column quarterly list: the 46 sheet columns with the stamped year second.
QUARTERLY_LIST_COLUMNS = ["hcpcs_code", "clndr_hcpcs_yr_num"] + QUARTERLY_SHEET_NAMES[1:]

QUARTERLY_LIST_SCHEMA = StructType(
    [StructField("release_id", LongType()), StructField("publisher_id", LongType())]
    + [
        StructField(c, DateType() if c in QUARTERLY_DATE_COLUMNS else StringType())
        for c in QUARTERLY_LIST_COLUMNS
    ]
)

# The ten-column ASC list, after the release and publisher columns.
ASC_LIST_COLUMNS = [
    "hcpcs_code",
    "hcpcs_description",
    "hcpcs_asc_excluded",
    "hcpcs_asc_excluded_dt",
    "hcpcs_group",
    "hcpcs_group_begin_dt",
    "hcpcs_group_end_dt",
    "added_to_file_date",
    "last_edit_date",
    "user_id",
]
ASC_LIST_SCHEMA = _struct(
    "release_id bigint, publisher_id bigint, hcpcs_code string, hcpcs_description string, "
    "hcpcs_asc_excluded string, hcpcs_asc_excluded_dt date, hcpcs_group string, "
    "hcpcs_group_begin_dt date, hcpcs_group_end_dt date, added_to_file_date date, "
    "last_edit_date date, user_id string"
)

ASC_FINAL_COLUMNS = INPUT_SCHEMAS["asc_hcpcs_target"].fieldNames()
ASC_FINAL_KEY = ["publisher_id", "hcpc_cd", "hcpc_grp1_ind", "hcpc_grp1_eff_dt", "hcpc_grp1_end_dt"]
ASC_FINAL_UPDATE = ["hcpc_grp2_eff_dt", "hcpc_grp2_end_dt"]

CODE_DIM_COLUMNS = INPUT_SCHEMAS["code_dim_main"].fieldNames()
CODE_DIM_KEY = ["publisher_id", "hcpcs_code", "hcpcs_description", "hcpcs_group_begin_dt", "added_to_file_date"]
CODE_DIM_UPDATE = ["hcpcs_group", "hcpcs_group_end_dt", "last_edit_date", "user_id"]

# Header cells the jobs address by text: sheet letter and the exact expected text.
ASC_HEADER_CHECKS = [("A", "HCPCS Code")]
QUARTERLY_HEADER_CHECKS = [
    ("A", "HCPC"),
    ("AG", "ASC_DT"),
    ("AJ", "OPPS_DT"),
    ("AS", "ADD DT"),
    ("AT", "ACT EFF DT"),
    ("AU", "TERM DT"),
]

# Cell texts read as missing in every sheet: the spreadsheet reader's default
# missing-value markers, matched as whole, case-sensitive, untrimmed text.
DEFAULT_NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
]
# The quarterly list also reads a zero, in either written form, as missing.
QUARTERLY_NULL_TOKENS = DEFAULT_NULL_TOKENS + ["0", "0.0"]

# Provenance labels stamped into the user column of the published lists.
ASC_APPROVED_USER = "Raw asc data from CMS"
ASC_EXCLUDED_USER = "Raw asc data excluded for 2020 payment from CMS"
CODE_DIM_USER_PREFIX = "new data process from CMS-site by "
