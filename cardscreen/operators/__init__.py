"""DataFrame-to-DataFrame jobs: ingest with rejects, clean-up, scoring,
profiles and joins, reports, exploration, identity rings, the fraud-propensity
model and load-test transactions. Each works on a table; the row-wise ones
work unchanged on a stream."""
