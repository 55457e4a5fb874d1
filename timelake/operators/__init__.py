"""DataFrame -> DataFrame operators: filters, projections, generators, dedup."""
from timelake.operators.generators import cross_explode, expansion_rows, explode_keep
from timelake.operators.projection import for_tenant, in_period, replace_payload, select_report, tenant_id_value

__all__ = [
    "cross_explode",
    "expansion_rows",
    "explode_keep",
    "for_tenant",
    "in_period",
    "replace_payload",
    "select_report",
    "tenant_id_value",
]
