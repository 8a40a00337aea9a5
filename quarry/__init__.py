"""quarry: raw tables and streams to reports and models, as Spark jobs.

Operators are plain ``DataFrame -> DataFrame`` functions that chain with
``df.transform``; jobs in ``quarry.plans`` compose them over named tables.
"""

__version__ = "0.1.0"
