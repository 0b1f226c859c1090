"""Analytics operators, implemented as DataFrame transformations.

The log may be heavily skewed towards a single session, user, product or page. Operators therefore
aggregate before they shuffle, and never sort or collect a whole session in one task; see
:mod:`shoptrail.operators.ordering`.
"""
