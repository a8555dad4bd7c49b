"""DataFrame operators: functions from DataFrames and column names to DataFrames."""
