"""pollcount: election tallying and reporting on Apache Spark.

Every report is a DataFrame transformation built from Spark built-in
expressions, so the same code runs on a laptop or on a cluster.  The
package is organised as:

* ``sources``   - declared schemas, table readers, stream readers and sinks
* ``functions`` - column expressions (voter info fields, ballot classes,
                  JSON member lists, guarded percentages, name keys)
* ``operators`` - reusable DataFrame operators (top slate per group, counts
                  per listed region, connected components, lineage cuts)
* ``plans``     - the results themselves, one function per report
* ``streaming`` - Structured Streaming jobs for ballots arriving live
* ``jobs``      - one entry point per report taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
