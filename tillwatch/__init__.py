"""tillwatch: Spark jobs that monitor ID checks on age-restricted sales.

The package loads a shop list, till sales and mystery-shopper test purchases,
scores every cashier on four training signals, reports test purchase pass
rates, and exports the results for BI tools. Every job is a composition of
Spark DataFrame operations, so the same code runs on a laptop or a cluster.

Layout:

* ``sources``   - reading raw inputs, writing typed tables and CSV extracts,
                  incremental loads.
* ``functions`` - column expressions shared by the jobs (typing, rates, bands)
                  and distributed rank / percentile helpers.
* ``operators`` - the jobs themselves, as functions from DataFrames to a
                  DataFrame.
* ``plans``     - entry points that read a data folder and run one job, and the
                  whole nightly refresh.
* ``streaming`` - Structured Streaming versions of the loads and live reports.
"""

from tillwatch.config import Thresholds

__all__ = ["Thresholds"]
