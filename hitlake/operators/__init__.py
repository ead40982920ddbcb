"""DataFrame -> DataFrame operators of the hit pipeline.

Every operator is a pure function over DataFrames, shared by batch jobs and
streaming micro-batches. They build lazy plans only; nothing is collected.
"""
