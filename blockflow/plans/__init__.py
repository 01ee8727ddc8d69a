"""Jobs and reports, grouped by topic.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
also accept `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
A `.sql` file next to a module is a reference implementation of one of its results, used in tests.
"""
