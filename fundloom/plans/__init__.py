"""Batch jobs and reports over a directory of input tables.

Each is a function ``(spark, data_dir, **options) -> DataFrame``. Jobs that write output take a
``store`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
