"""Jobs: compositions of operators over named input tables, plus their reference SQL.

Every public job function takes ``(spark, root)`` where ``root`` is the folder
holding the input tables, runs over the whole tables and returns a DataFrame.
"""
