"""Weekly demand forecasting on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``models`` trainable
models. ``sources`` reads and writes tables, ``streaming`` keeps them up to date, and ``plans`` composes all of
these into jobs that run on a folder of input tables.
"""
