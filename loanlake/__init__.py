"""loanlake: a Spark-native medallion pipeline for loan-portfolio credit analytics.

Monthly loan snapshots from a loan-management feed are landed as text in a bronze layer,
typed and enriched with arrears measures (months on book, missed installments, first missed
date, days past due) in a silver layer, and turned into credit-default labels in a gold layer.
Reports, data-quality checks, batch reconciliation, request-driven backfills and streaming
ingestion are built on the same DataFrame transforms.

Subpackages:

* ``sources``   -- readers for the feed and its companion tables, and the partitioned layer store
* ``functions`` -- column expressions: lenient parsing, arrears arithmetic, buckets, calendar
* ``operators`` -- ``DataFrame -> DataFrame`` transforms (schema, arrears, labels, reports)
* ``plans``     -- jobs that read a tables folder and return a result ``DataFrame``
* ``streaming`` -- Structured Streaming versions of ingestion, labelling and monitoring
"""

from loanlake.params import (
    BACKFILL_END,
    BACKFILL_START,
    COHORT_CUTOFF,
    DEFAULT_DPD,
    DEFAULT_MOB,
    FINAL_INSTALLMENT,
    LabelDefinition,
)

__all__ = [
    "BACKFILL_END",
    "BACKFILL_START",
    "COHORT_CUTOFF",
    "DEFAULT_DPD",
    "DEFAULT_MOB",
    "FINAL_INSTALLMENT",
    "LabelDefinition",
]
