"""The analyses: functions from input DataFrames to result DataFrames."""
