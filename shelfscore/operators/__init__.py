"""Table-level building blocks: profiling, encoding, splitting, fitting and evaluation.

Operators are independent of any specific table. They collect only bounded-size fitted state to
the driver, such as one value per column or one row per feature, and never the input rows.
"""
