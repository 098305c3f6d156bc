"""Models trained on attendance and booking data.

Predictive models are trained on earlier years and return the actual outcome, where known, alongside
each prediction, so every run can be evaluated as a backtest.
"""
