"""Reusable DataFrame operators behind the jobs.

Each operator takes and returns DataFrames and is written with built-in Spark
expressions, so Catalyst can prune, push down and plan the shuffles.
"""
