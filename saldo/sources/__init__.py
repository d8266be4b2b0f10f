"""Typed readers and writers for the collection job's inputs and outputs."""
