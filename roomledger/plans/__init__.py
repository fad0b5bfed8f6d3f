"""Warehouse builds (dimensions, facts), business questions, worksheets,
maintenance runs and models, each a plan over DataFrames."""
