"""shelfwise: a review-driven book recommender built as Spark DataFrame jobs.

The package turns raw book reviews into ranked suggestions:

* ``sources``   -- declared-schema readers for the review tables and the
  persistence of model artefacts (id indexes, factors, text model, versions).
* ``functions`` -- column expressions (sentiment from class scores, composite
  score, dot products, seeded split hashes).
* ``operators`` -- DataFrame-to-DataFrame building blocks (validation, counts,
  id indexing, splits, cosine similarity, top-k recommendation, metrics,
  factor and text models).
* ``plans``     -- the end-to-end jobs; each takes ``(spark, root)`` where
  ``root`` is the folder holding the tables as ``<name>.parquet``.
* ``streaming`` -- Structured Streaming jobs for the activity log and sign-ups.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
