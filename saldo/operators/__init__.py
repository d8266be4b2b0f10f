"""DataFrame -> DataFrame operators of the collection job.

Operators take DataFrames and plain parameters and return lazy DataFrames; they
never collect rows to the driver.
"""
