"""The daily infection-prevention checklist cleaning, built from formsift operators.

``checklist`` holds the form preset (key columns, compared ranges, room columns);
the other modules are the jobs: parent audit and cleaning, room audit and cleaning,
reviewer lists, reports, the full cleaning run and its incremental variant.
Each job has a DataFrame-level function and a ``(spark, root)`` entry point that reads
the tables of one dataset folder.
"""
