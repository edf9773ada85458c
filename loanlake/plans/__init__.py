"""Jobs that read a tables folder and return a result ``DataFrame``: layer builds and
backfills, credit analysis, portfolio and loan reports, data-quality checks, extract-batch
handling, backfill requests and approximate reports."""
