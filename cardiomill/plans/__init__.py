"""End-to-end jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that also write tables, models or submissions accept `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `sql` package contains DuckDB reference queries for jobs with exactly defined results.
"""
