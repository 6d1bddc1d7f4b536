"""corvid: text, link, stream, wide-column and learning jobs expressed as Spark DataFrame plans.

Operators take DataFrames and column names and return DataFrames.  The ``plans``
package binds them to a folder of Parquet tables, one function per named job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
