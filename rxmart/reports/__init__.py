"""Entry points that run the standard reports and loads on a directory of source tables.

Every function takes `(spark, source_dir)` and returns a DataFrame; additional arguments override
its default filters. Each module has a `<module>_sql` counterpart with the equivalent plain SQL.
"""
