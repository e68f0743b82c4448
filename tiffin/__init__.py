"""tiffin: food-delivery order analytics as Spark jobs.

Subpackages: ``functions`` (strict text parsing as Spark expressions),
``sources`` (table loading, CSV connector, versioned Parquet tables),
``operators`` (dedup, enrichment, rollups, top-k, trends), ``plans`` (the
jobs, each taking a session and a folder of landed tables) and ``streaming``
(the live order feed).
"""
