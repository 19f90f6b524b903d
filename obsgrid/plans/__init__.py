"""Batch jobs that combine sources, operators and sinks and write to an output directory."""
