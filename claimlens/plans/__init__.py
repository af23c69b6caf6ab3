"""Named jobs.  Each takes a SparkSession and the folder of landed tables and returns
(or writes and returns) its result table."""
