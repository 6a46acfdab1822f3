"""Composite jobs over a folder of cohort tables. Each query function takes
``(spark, base_dir)`` and returns a DataFrame; the ``.sql`` files beside them state the
same results in SQL for checking."""
