"""Table readers with declared schemas, delimited files and Parquet writes."""
from riskframe.sources.tables import (
    COHORTS,
    cohort_profiles,
    cohort_trades,
    cohort_views,
    profile_schema,
    read_table,
    trade_schema,
    view_schema,
)

__all__ = [
    "COHORTS",
    "cohort_profiles",
    "cohort_trades",
    "cohort_views",
    "profile_schema",
    "read_table",
    "trade_schema",
    "view_schema",
]
