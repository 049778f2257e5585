"""Predefined jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables, reports or checkpoints also take ``work_dir``. Reusing a ``work_dir``
resumes an interrupted job; if it is omitted, a new directory under ``spark.checkpoint.dir`` is used.
"""
