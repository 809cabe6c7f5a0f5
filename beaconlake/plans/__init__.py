"""Entry points that each run one job or report on a directory of input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write data also accept a
``lake_dir``; if it is omitted, they use a new temporary directory and persist nothing.
"""
