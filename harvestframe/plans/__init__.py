"""Named jobs: each reads the stored tables below a folder and returns its result DataFrame.

Every function takes ``(spark, tables_dir)``; parameters that a user would vary (a root node,
a search phrase, a tagset path) are keyword arguments with the documented defaults.
"""
