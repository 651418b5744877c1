"""Checking claims against the dates on which their codes were approved or excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def claim_statuses(claims: DataFrame, approvals: DataFrame) -> DataFrame:
    """``publisher_id, hcpcs_code, service_year, status, n_claims, amount``: claims by what their code was on the day of service.

    ``claims`` has ``publisher_id, hcpcs_code, service_date, amount``, and ``approvals``
    the rows of the ASC final table. A day is covered by an approval from its first to
    its last day, which may be open; it is ``excluded`` once a covering row's exclusion
    has begun, else ``approved``, and without any covering row ``not_approved``.

    Claims are first summed up by day, so a code has at most one row a day to match.
    Approvals are dealt into the years that they cover, which makes the search for
    covering rows an equality join with a small rest.
    """
    day = ["publisher_id", "hcpcs_code", "service_date"]
    days = claims.groupBy(*day).agg(F.count(F.lit(1)).alias("n_claims"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount"))
    days = days.withColumn("service_year", F.year("service_date")).checkpoint()
    first, last = days.agg(F.min("service_year"), F.max("service_year")).first()
    if first is None:
        first = last = 0
    covers = approvals.where("hcpc_grp1_ind = 'Y' AND hcpc_grp1_eff_dt IS NOT NULL").groupBy(
        "publisher_id", F.col("hcpc_cd").alias("hcpcs_code"), F.col("hcpc_grp1_eff_dt").alias("start"), F.col("hcpc_grp1_end_dt").alias("end")
    ).agg(F.min("hcpc_grp2_eff_dt").alias("excluded_from"))
    years = F.filter(F.lit(list(range(first, last + 1))), lambda y: (y >= F.year("start")) & (F.col("end").isNull() | (y <= F.year("end"))))
    covers = covers.withColumn("service_year", F.explode(years))
    date = F.col("service_date")
    matched = days.select(*day, "service_year").join(covers, ["publisher_id", "hcpcs_code", "service_year"])
    matched = matched.where((date >= F.col("start")) & (F.col("end").isNull() | (date <= F.col("end"))))
    states = matched.groupBy(*day).agg(F.coalesce(F.bool_or(F.col("excluded_from") <= date), F.lit(False)).alias("excluded"))
    status = F.when(F.col("excluded"), "excluded").when(~F.col("excluded"), "approved").otherwise("not_approved")
    found = days.join(states, day, "left").withColumn("status", status)
    return found.groupBy("publisher_id", "hcpcs_code", "service_year", "status").agg(F.sum("n_claims").alias("n_claims"), F.sum("amount").alias("amount"))
