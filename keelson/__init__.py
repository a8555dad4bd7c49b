"""keelson: batch analytics on Spark SQL, pyspark.ml and DataFrame graph algorithms.

Every public function either takes DataFrames and returns a DataFrame (the
operators in :mod:`keelson.operators`) or takes a SparkSession and a folder of
Parquet tables and returns the finished report (the plans in
:mod:`keelson.plans`). Nothing is collected to the driver except model
parameters and convergence counts.
"""

__version__ = "0.1.0"
