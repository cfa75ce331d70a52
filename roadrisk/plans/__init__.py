"""End-to-end jobs and the named queries built from the operators.

``jobs`` holds the stage jobs that read inputs and write outputs (clean,
features, graph, model). ``queries`` exposes every named query as a function
of ``(spark, base_dir)`` that reads the raw tables under ``base_dir`` and
returns a DataFrame.
"""
