"""Statistical models of the fleet's historical data.

Spark aggregates the data to sufficient statistics whose size does not depend on the number of
sites. Only those statistics are collected to the driver.
"""
