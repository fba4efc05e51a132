"""Column expressions: lenient parsers, calendar helpers and null-aware aggregates.

Everything here builds built-in Spark expressions, so it runs inside whole-stage codegen
on the executors with no Python in the data path.
"""
