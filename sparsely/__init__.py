"""sparsely: sparse matrix products on Spark.

A matrix is a DataFrame of coordinate entries ``(i bigint, j bigint, v double)``.
The main entry points:

* ``sparsely.sources.read_entries`` reads and validates coordinate text;
* ``sparsely.operators.matmul`` / ``matmul_ordered`` / ``chain`` / ``gram``
  build product plans;
* ``sparsely.sinks.write_entries`` writes row-major coordinate text;
* ``sparsely.plans.file_jobs.multiply_files`` is the file-to-file job (also
  ``python -m sparsely.plans.cli``);
* ``sparsely.plans.landing`` and ``sparsely.streaming`` load, check and
  multiply files as they land.
"""

__version__ = "0.1.0"
