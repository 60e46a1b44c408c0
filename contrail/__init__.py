"""contrail: Spark jobs that turn raw departure and weather reports into analysis-ready
tables, profiles and trained delay classifiers.

The package is organised as plain functions from DataFrame to DataFrame:

* ``contrail.functions``  column expressions (decoders, parsers, flags)
* ``contrail.operators``  reusable DataFrame operators (joins, ranking, profiling, sampling)
* ``contrail.sources``    readers, writers and the versioned table store
* ``contrail.plans``      the flight/weather pipeline composed from the operators
* ``contrail.ml``         feature preparation, model fitting, scoring and metrics
* ``contrail.streaming``  Structured Streaming versions of the loading and scoring jobs
* ``contrail.jobs``       one entry point per job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
