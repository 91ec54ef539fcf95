"""dqforge: a PySpark data-quality toolkit.

It generates related retail tables from fixed formulas, injects controlled
defects into copies of them together with a ground-truth manifest, profiles
any table column by column, and runs row-count, referential, range and
defect-rule checks. Every step is a DataFrame plan that Spark distributes;
nothing larger than a handful of bounds or counts is brought to the driver.

Subpackages:

- ``sources``: reading and writing the stored tables and their declared schemas.
- ``functions``: column expressions shared by the operators (value rendering,
  rule predicates).
- ``operators``: DataFrame-to-DataFrame building blocks (key slices, defects,
  generators, profiles, checks, audits).
- ``plans``: complete jobs over a folder of tables, one function per job.
- ``streaming``: incremental versions of the quality counts over arriving rows.
"""

__version__ = "0.1.0"
