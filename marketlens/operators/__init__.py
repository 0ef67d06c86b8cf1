"""DataFrame operators of the sales job: joins, cleaning, features, audits, reports."""
