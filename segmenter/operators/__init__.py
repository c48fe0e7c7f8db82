"""DataFrame-to-DataFrame building blocks of the clustering jobs."""
