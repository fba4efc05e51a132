"""formsift: duplicate and discrepancy resolution for repeated form submissions on Spark.

A form tool exports one parent row per submission and child tables for repeat groups.
People submit the same visit several times, exports overlap, and answers drift between
copies.  formsift audits such tables (which business keys were submitted more than once,
which answers disagree), keeps the latest submission of each key, cascades the deletion to
child rows and resolves duplicates among the remaining children.  Every step is a lazy
DataFrame transformation, so the whole cleaning is planned by Catalyst and runs on the
cluster; nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
