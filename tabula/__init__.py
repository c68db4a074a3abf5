"""tabula: build period-partitioned analytical tables on Spark.

A table is described by a :class:`tabula.spec.TableSpec` (SQL template, columns,
partitions, storage format). The build operators bind each period into the
template, check that the sources are ready, write the periods as partitioned
files, register the table in the catalog and report every period's outcome.
The plans package holds the monitoring and analytics jobs that a credit-risk
data team runs over the same sources and over the build log.
"""

__all__ = ["spec", "session"]
