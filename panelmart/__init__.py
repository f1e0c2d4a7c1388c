"""panelmart: regional monthly time series on Spark.

Wide monthly files become long panels; panels become growth, benchmark and spread marts,
dashboard datasets and validated CSV extracts. ``panelmart.plans.jobs`` holds the named jobs,
``panelmart.operators`` the DataFrame functions they are built from.
"""

__version__ = "0.1.0"
