"""Ready-made analyses of the combined table.

Each analysis is a function of DataFrames (the combined table and, where
needed, a lookup) plus a ``*_job`` of ``(spark, root)`` that reads the
tables of a data folder. Many analyses also ship a reference SQL text
(``<name>.sql`` beside this file, see ``popstats.reference``) that states
the same result in plain SQL over the stored tables.
"""
