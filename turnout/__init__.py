"""Participation analytics on Spark.

Turns raw volunteer sign-up and event ticket-order exports into canonical
tables, matches people across them by email, and computes growth,
activation, repeat attendance, event concentration, impact estimates,
audience composition and data-quality results as lazy Spark DataFrames.
"""
