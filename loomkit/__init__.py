"""loomkit: reusable PySpark DataFrame operators and jobs.

Every operator takes DataFrames and column names and returns a DataFrame, so
Catalyst plans the whole job.  Readers live in ``loomkit.sources``, Column
expression helpers in ``loomkit.functions``, table operators in
``loomkit.operators``, whole jobs over a folder of tables in ``loomkit.plans``
and Structured Streaming jobs in ``loomkit.streaming``.
"""

__version__ = "0.1.0"
