"""Runnable reports and jobs: each is a function of ``(spark, base_dir)``.

``base_dir`` is the folder holding the input tables (``<name>.parquet``).
Jobs that write tables put them in a fresh folder under the shared folder
named by ``spark.checkpoint.dir``.
"""
