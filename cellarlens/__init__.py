"""cellarlens: a wine catalogue recommender built as Spark DataFrame jobs.

Loads and validates the catalogue, user and rating tables, summarises the
ratings, ranks wines by a vote-weighted score, and finds similar wines by
shared raters, by attribute tokens or by TF-IDF of their food pairings -
for one wine, a batch of wines or the whole catalogue.
"""
