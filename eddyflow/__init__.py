"""eddyflow: batch and streaming event analytics on Spark DataFrames.

Every job is a plan of DataFrame operations that Catalyst optimises; the same
functions accept batch or streaming DataFrames wherever Spark allows it.

Subpackages:
    sources    -- readers for files, tables, databases and message buses
    streaming  -- sinks, triggers and the helper that drains a stream
    functions  -- column expressions: parsing, text, scalar helpers, UDFs
    operators  -- relational building blocks: joins, windows, ranking
    plans      -- the jobs themselves, one module per data domain
"""

__version__ = "0.1.0"
