"""Plans of the mart: the six stages, window runs and backfills, and the reports built on them.

``stages`` holds the stage plans, ``mart`` runs them (one window, many days, resumable
backfills, restatements and merges), and the other modules are reports over the inputs, the
stage tables or a month of final lines. SQL files and ``*_SQL`` constants state the expected
rows of each plan in DuckDB over the raw inputs.
"""
