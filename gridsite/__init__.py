"""Battery-siting analytics on Spark.

Turns landed real-time electricity price reports into a clean price panel,
derives per-location spread, spike and basis features, scores locations with a
regularised linear model, measures monthly downside risk and picks a
diversified three-site portfolio.  Every step is a DataFrame -> DataFrame
function, so the whole chain is planned and optimised by Spark.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
