"""tessera: batch and streaming jobs on tables and text, written with the Spark DataFrame API.

Subpackages:

- ``sources``: reading the input tables, text folders and versioned snapshot tables.
- ``functions``: column expressions (name keys, lenient casts, commit-log parsing).
- ``operators``: DataFrame-to-DataFrame building blocks (keyed counts, merges, sketches, generators).
- ``plans``: the named jobs, each a function of ``(spark, data_dir)`` that returns a DataFrame.
- ``streaming``: Structured Streaming versions of the jobs that must stay current.
"""

__version__ = "0.1.0"
