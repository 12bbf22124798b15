"""waferline: process-control analytics for a wafer factory, built on Spark DataFrames.

Subpackages:

* ``functions`` -- column expressions (work weeks, padded ids, labels, encodings);
* ``operators`` -- DataFrame-to-DataFrame building blocks (rule filters, table changes,
  week axes, validation, cell codecs, HTML rendering);
* ``sources`` -- readers and writers (CSV, per-key files, JDBC, snapshots, versioned tables);
* ``plans`` -- the report pipelines (weekly OOC, parameter drift, load ports, lots, faults);
* ``streaming`` -- the same pipelines kept current from arriving data.
"""

__version__ = "0.1.0"
