"""fleetlens: workload and capacity analytics for data-cluster telemetry, on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   readers and writers for the telemetry tables, extracts and snapshots;
* ``functions`` column expressions shared by the operators (number parsing, sizes,
  normal CDF, blob decoding, distributed positions);
* ``operators`` the building blocks: event folding, document joins, scoring,
  query screening, host capacity, report unnesting, listings and reshaping;
* ``plans``     end-to-end jobs over a folder of tables, one function per report;
* ``streaming`` incremental versions of the jobs that must follow arriving data.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
