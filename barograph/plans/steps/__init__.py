"""Run individual ingestion steps in isolation to inspect their output on real data.

Use these to trace an unexpected job result to the step that caused it. They call the same functions
as the jobs themselves.
"""
