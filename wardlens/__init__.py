"""wardlens: readmission analytics for hospital encounter tables on Spark.

The package is a set of plain functions over ``DataFrame`` and ``Column``:

* ``wardlens.functions``  column expressions (bands, month labels, exact rounding, risk scores)
* ``wardlens.sources``    table and CSV readers and writers, including the raw line parser
* ``wardlens.operators``  profiling, cleaning, sampling, metrics and the segment reports
* ``wardlens.plans``      the readmission forest and the two end-to-end runs
* ``wardlens.streaming``  Structured Streaming versions of ingest, reports and scoring
"""

from wardlens.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
