"""Schema-agnostic DataFrame operators for duplicate audits and resolution.

Every operator takes column names as parameters and returns a lazy DataFrame, so they
compose with ``DataFrame.transform`` on any flat form schema.
"""
