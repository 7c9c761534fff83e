"""Spark jobs for a small-cap value screen, an equal-weight rebalance planner
and a daily volatility-breakout signal engine.

Every operator is a DataFrame-in, DataFrame-out function; the ``plans`` modules
wire them into whole jobs over a folder of input tables, and ``streaming``
holds the Structured Streaming versions of the tick and balance jobs.
"""
