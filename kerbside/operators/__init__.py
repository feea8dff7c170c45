"""DataFrame-to-DataFrame operators over the parking tables.

Operators take DataFrames (plus scalar parameters) and return DataFrames;
they never read files, the clock or collect fact rows to the driver.
"""
