"""Command line: ``spark-submit --py-files sparsely.zip sparsely/plans/cli.py LEFT RIGHT PRODUCTS RESULT``.

Locally, ``python -m sparsely.plans.cli LEFT RIGHT PRODUCTS RESULT`` does the same.

Multiplies the coordinate files LEFT and RIGHT, keeps the partial products
at PRODUCTS (pass ``-`` to keep none) and writes the row-major result to
RESULT. Exits with status 0 on success and 1 on any error.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from sparsely.plans.file_jobs import multiply_files


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 4:
        print(__doc__, file=sys.stderr)
        return 1
    left, right, products, result = args
    session = spark or SparkSession.builder.appName("sparsely-multiply").getOrCreate()
    try:
        multiply_files(session, left, right, result, None if products == "-" else products)
    except Exception as err:  # any failure is reported and becomes exit status 1
        print(f"multiply failed: {err}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
