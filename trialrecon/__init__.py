"""trialrecon: reconcile and summarise field-trial exports with Spark.

Planned trial programmes from a task tracker are matched to field
observations of tractors; the jobs list what is missing on either side and
compute per-team progress toward target engine hours.
"""

__version__ = "0.1.0"
