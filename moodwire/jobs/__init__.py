"""Batch jobs. Each takes its input rows and an output path, and is safe to rerun."""
