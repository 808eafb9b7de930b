"""Composite jobs: each takes (spark, folder) and returns a DataFrame.

folder holds papers.parquet, citations.parquet, labeled_pairs.parquet and
candidate_pairs.parquet. Intermediate and result tables that must survive a
restart are written under the session's checkpoint folder.
"""
