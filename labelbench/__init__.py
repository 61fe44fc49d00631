"""labelbench: audit classifiers that may abstain, as Spark DataFrame jobs.

The package evaluates services that guess a person's gender from a name and
may answer "unknown".  It enriches labelled names with recorded vendor
answers, measures error, abstention and bias from a three-by-three confusion
matrix, tunes confidence thresholds with constrained cross-validation and
ranks providers against each other.

Layout:

* ``functions``  - Column expressions (name cleaning, labels, scores, metrics).
* ``sources``    - Table readers, response decoding and evaluated-table storage.
* ``operators``  - DataFrame -> DataFrame building blocks (confusion cells,
  exact ranks and folds, grids, sweeps, lookups, distributions).
* ``plans``      - Complete jobs of ``(spark, data_dir)`` that read the tables
  and return a result DataFrame.
* ``streaming``  - Structured Streaming jobs over arriving evaluated rows and
  vendor responses.
"""

from labelbench.providers import PROVIDERS, Provider

__all__ = ["PROVIDERS", "Provider"]
