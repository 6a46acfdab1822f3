"""riskframe: customer default-risk features, profiling and boosted-tree scoring on Spark.

The package turns three raw tables per cohort (customer profiles, app page-view
log, account transaction log) into one feature row per customer, profiles and
encodes that table, and trains, validates, tunes and applies a gradient-boosted
default model. Every step is a DataFrame or MLlib job, so it runs unchanged from
a laptop to a cluster.

Layout:

* ``sources``   -- declared schemas, cohort readers, CSV/TSV files, table writes
* ``functions`` -- column expressions (time parsing, numeric text, off-hours, levels)
* ``operators`` -- DataFrame -> DataFrame building blocks (cleaning, aggregates,
  joins, windows, set operations, encoding, metrics)
* ``plans``     -- composite jobs over a folder of tables (feature table, model)
* ``streaming`` -- incremental feature tables over streamed logs
"""

from riskframe.config import FeatureSpec, ModelSpec

__all__ = ["FeatureSpec", "ModelSpec"]
