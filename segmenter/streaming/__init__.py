"""Structured Streaming versions of the ingest, labelling and report jobs."""
