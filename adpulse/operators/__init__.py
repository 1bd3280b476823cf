"""DataFrame -> DataFrame building blocks.

Operators take their columns and rules as arguments, with the ad-log values
as defaults, so they work on any table with the right columns.  None of them
collects fact rows to the driver.
"""
