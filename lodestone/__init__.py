"""lodestone: raw tables to findings on Spark.

Cleaning, joins and conversion funnels, the statistics behind exploratory
charts, feature preparation, regression, classification and text models,
evaluation, and forecasting across many time series, all expressed as
DataFrame plans so that the work runs on the executors.
"""

__version__ = "0.1.0"
