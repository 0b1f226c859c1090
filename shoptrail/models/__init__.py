"""Models trained on the action log.

Predictive models hold out the last seven days of the log, so their output shows predictions
alongside actual outcomes.
"""
