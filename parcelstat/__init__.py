"""parcelstat: order-delivery analytics and low-rating risk scoring on Spark.

The package turns marketplace order tables into answers to one question --
do late deliveries lead to worse reviews? -- and into a model that scores
the risk of a 1-2 star review, on DataFrames, MLlib and Structured
Streaming.  Sub-packages:

* ``sources``    -- declared table schemas, readers and CSV export/import
* ``functions``  -- column expressions (delivery arithmetic, request checks,
                    statistics helpers)
* ``operators``  -- DataFrame-to-DataFrame building blocks (cleaning, rank
                    tests, tree ensembles, SHAP, curves, training)
* ``plans``      -- the jobs, each a function of ``(spark, data_dir)``
* ``streaming``  -- the same scoring and statistics as continuous queries
"""

from parcelstat.schemas import FEATURES

__all__ = ["FEATURES"]
__version__ = "0.1.0"
