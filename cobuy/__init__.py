"""cobuy: order enrichment and item-to-item recommendation as Spark DataFrame jobs.

Two families of work live here:

* order enrichment: order lines are joined to the current product catalog,
  orphans (lines naming an unknown product) are listed on the side, and the
  enriched lines are written as space-separated text sorted by product id;
* item-based collaborative filtering: items rated by the same users are
  counted into a co-occurrence matrix C, every user's ratings are multiplied
  by C and the ten best scored items per user are kept.

Every operator takes and returns DataFrames and is built from Spark's own
joins, aggregates and windows, so Catalyst prunes columns, pushes filters to
the scans and AQE picks join strategies at run time.
"""

__version__ = "0.1.0"
