"""`pyspark.ml` estimators and models for DataFrames with `id`, `features` and, for training, `y` columns.

`features` is a fixed-length `array<double>` in which null elements represent missing values.
"""
