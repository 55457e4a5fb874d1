"""Row filters and column replacement over event rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timelake.schema import REPORT_COLUMNS


def replace_payload(df: DataFrame, payload: str, columns: Mapping[str, Column], drop: Sequence[str] = ()) -> DataFrame:
    """Add derived columns, then remove the payload and any scratch columns.

    Every other column passes through unchanged and in place; the derived
    columns follow them in the given order.  Built as one projection.
    """
    removed = {payload, *drop}
    kept = [F.col(f"`{c}`") for c in df.columns if c not in removed and c not in columns]
    return df.select(*kept, *[value.alias(name) for name, value in columns.items()])


def select_report(df: DataFrame) -> DataFrame:
    """The report columns, in report order."""
    return df.select(*REPORT_COLUMNS)


def in_period(df: DataFrame, month: int, year: int | None = None, year_col: str = "ano", month_col: str = "mes") -> DataFrame:
    """Rows whose period is ``month`` of ``year`` (of any year when ``year`` is None).

    Rows without a period (no leading date) drop out.
    """
    condition = F.col(month_col) == F.lit(month)
    if year is not None:
        condition = condition & (F.col(year_col) == F.lit(year))
    return df.filter(condition)


def tenant_id_value(tenant: Column | str) -> Column:
    """A tenant id as ``bigint``: numbers kept, integer text (``'33'``) parsed, other text NULL."""
    tenant = F.col(tenant) if isinstance(tenant, str) else tenant
    return tenant.try_cast("bigint")


def for_tenant(df: DataFrame, tenant_id: int, month: int | None = None, tenant_col: str = "tenantId",
               year: int | None = None) -> DataFrame:
    """Rows of one tenant (and optionally one month); NULL tenants drop out."""
    condition = tenant_id_value(tenant_col) == F.lit(tenant_id)
    if month is not None:
        condition = condition & (F.col("mes") == F.lit(month))
    if year is not None:
        condition = condition & (F.col("ano") == F.lit(year))
    return df.filter(condition)
