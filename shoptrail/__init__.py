"""Clickstream session analytics for e-commerce sites, built on PySpark.

Two terms are used throughout the package. The *log* is the raw ``user_visit_action`` table, which
stores dates, timestamps and id lists as strings. *Actions* are its rows after parsing by
:func:`shoptrail.operators.actions.parse_actions`.
"""

__version__ = "0.1.0"
