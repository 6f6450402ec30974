"""Models trained on traffic data: forecasts, scores, segments and recommendations.

Features are built with the same operators as the reports. A model evaluated on a later holdout
period takes that period's first date as its ``cutoff``, and is trained only on earlier data.
"""
