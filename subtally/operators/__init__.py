"""DataFrame transformations, one module per subject.

Every operator takes DataFrames and plain parameters and returns a DataFrame.
They use Spark's built-in expressions only, so each runs inside whole-stage
code generation with no Python in the data path.
"""
