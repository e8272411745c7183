"""Readers and writers: input tables, the raw CSV store and the partitioned clean table."""
