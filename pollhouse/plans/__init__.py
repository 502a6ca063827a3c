"""Named job entry points.

Each job takes a SparkSession and a directory of input tables, and returns a DataFrame. Jobs that
write also take a ``warehouse_dir``; if omitted, they write to a new warehouse in the shared
scratch directory.
"""
