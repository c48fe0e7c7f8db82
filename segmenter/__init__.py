"""Cosine k-means segmentation of device embedding vectors on Spark.

The package reads exported vector text and array snapshots, validates and
deduplicates them, trains reproducible k-means models under cosine distance
(centers are plain means of the raw vectors), labels every record with its
nearest center and reports on models, clusters and export quality.

Layout:

* ``sources``   -- readers and writers: vector text lines, saved center text,
                   text sinks and partitioned tables.
* ``functions`` -- column expressions over vector and time-key columns.
* ``operators`` -- DataFrame-to-DataFrame building blocks: nearest-center
                   search, training, cluster reports, approximations.
* ``plans``     -- named jobs that read a folder of tables and return one
                   DataFrame each.
* ``streaming`` -- Structured Streaming versions of the labelling, dedup and
                   quality jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
