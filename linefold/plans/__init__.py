"""Complete jobs over named tables.

Each job takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` dataset per table), plus job parameters, and returns a
DataFrame. Jobs that write output take a destination; when none is given
they write below the shared folder named by ``spark.checkpoint.dir``.
"""
