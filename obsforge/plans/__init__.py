"""Batch jobs that compose operators to publish a release or produce a report."""
