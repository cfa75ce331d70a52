"""Column expressions: text normalisation, time, geometry, issue scoring, weather.

Each function takes and returns ``Column`` objects built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""
