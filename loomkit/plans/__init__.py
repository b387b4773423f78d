"""Jobs over a folder of tables.

Each job is a function ``(spark, root)`` that reads the tables it needs from
the folder ``root``, runs the operators and returns the result DataFrame.
Jobs that must write do so below ``loomkit.session.new_work_dir``.  Where a
result can be stated in SQL, the module also holds that statement as a
constant (DuckDB dialect, tables as views under their own names), used by the
tests as an independent check.
"""
