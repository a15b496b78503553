"""sparkfolio: business-table analytics on Spark DataFrames.

The package turns raw operational tables (retail sales, bike trips, purchases
and returns, workshop repairs, clinical records, telecom subscribers) into
clean marts, KPIs, statistical tests and model outputs.  Every job is a plain
function of DataFrames, so it composes with ``DataFrame.transform`` and runs
unchanged from a laptop session to a large cluster.

Layout:

* ``sources``   -- explicit schemas, readers and catalog writers
* ``functions`` -- column expressions (text, dates, numbers, patterns)
* ``operators`` -- reusable DataFrame operators (quality, aggregation,
  quantiles, statistics, features, neighbours, models, evaluation)
* ``plans``     -- end-to-end analyses built from the operators
* ``streaming`` -- Structured Streaming versions of incremental counts
"""

__all__ = ["session"]
