"""What later documents changed: corrections to delivered reports, and the audit trail of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timelake.operators import latest_per_key
from timelake.operators.dedup import version_order
from timelake.plans.flatten import flatten_records, report_rows
from timelake.plans.report import in_months
from timelake.schema import RAW_EVENT_COLUMNS, REPORT_COLUMNS

REPORT_KEY = ["tenantId", "ano", "mes", "eventId"]


def report_corrections(events: DataFrame, tenant_ids: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows of today's monthly reports that the delivered ones lack (``change`` 'added') or have differently ('changed').

    ``deliveries`` says when the reports of a month (``ano``, ``mes``) were delivered
    (``delivered_at``); months without one have no corrections.  A delivered report was built from the documents received by then.

    One pass gives both states: the newest version of each event is chosen among the documents on time and
    among the late ones, at most two rows, and the better of the two is today's.
    """
    rows = in_months(report_rows(events, keep=("updatedAt", "receivedAt"))).join(tenant_ids.select("tenantId"), "tenantId", "left_semi")
    rows = rows.join(deliveries, ["ano", "mes"]).withColumn("late", F.col("receivedAt") > F.col("delivered_at"))
    best = latest_per_key(rows, [*REPORT_KEY, "late"], "updatedAt", REPORT_COLUMNS)
    order = Window.partitionBy(*REPORT_KEY).orderBy(*version_order("updatedAt", [c for c in REPORT_COLUMNS if c not in REPORT_KEY]))
    report = F.struct(*REPORT_COLUMNS)
    best = best.withColumns({"rank": F.row_number().over(order), "delivered": F.lead(report).over(order)})
    changed = best.filter((F.col("rank") == 1) & F.col("late") & ~F.col("delivered").eqNullSafe(report))
    return changed.select(*REPORT_COLUMNS, F.when(F.col("delivered").isNull(), "added").otherwise("changed").alias("change"))


def event_changes(events: DataFrame) -> DataFrame:
    """Every flattened field that a version of an event changed, with its old and new value as text.

    A version is an ``updatedAt`` text of an event (NULL counts as one, before all others); if several rows
    share it, the smallest in column order stands for it.
    """
    fields = [c for c in RAW_EVENT_COLUMNS if c not in ("eventId", "updatedAt", "receivedAt")]
    flat = flatten_records(events.filter("eventId IS NOT NULL")).select(*RAW_EVENT_COLUMNS)
    versions = latest_per_key(flat, ["eventId", "updatedAt"], "eventId", RAW_EVENT_COLUMNS)
    values = F.array(*[F.col(c).cast("string") for c in fields])
    order = Window.partitionBy("eventId").orderBy(F.col("updatedAt").asc_nulls_first())
    versions = versions.select("eventId", "updatedAt", values.alias("new"))
    versions = versions.withColumn("before", F.lag(F.struct("updatedAt", "new")).over(order)).filter("before IS NOT NULL")
    names = F.array(*map(F.lit, fields))
    changes = F.filter(F.arrays_zip(names.alias("field"), F.col("before.new").alias("old_value"), F.col("new").alias("new_value")),
                       lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    changed = versions.select("eventId", "updatedAt", F.col("before.updatedAt").alias("previous_updatedAt"), F.explode(changes).alias("c"))
    return changed.select("eventId", "updatedAt", "c.field", "previous_updatedAt", "c.old_value", "c.new_value")
