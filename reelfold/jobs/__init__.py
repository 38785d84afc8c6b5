"""Built-in jobs that run against a directory of source tables.

Every job takes a SparkSession and the source directory (or a JDBC URL), and returns a DataFrame. Jobs that write
data also take an ``output`` directory, which defaults to a scratch directory that is deleted when Spark exits.

If a job can be expressed in plain SQL, ``sql/<job>.sql`` holds a reference query and the tests compare the results.
"""
