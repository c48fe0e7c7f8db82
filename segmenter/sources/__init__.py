"""Readers and writers for vector exports, saved models and job outputs."""
