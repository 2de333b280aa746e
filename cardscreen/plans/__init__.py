"""Named jobs over a data folder of Parquet tables, each a function of
(spark, folder) returning a DataFrame, and SQL stating the expected results of
those that have an exact answer."""
