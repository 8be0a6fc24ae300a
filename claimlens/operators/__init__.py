"""DataFrame operators: quality audits, percentiles, rules, scores and reports."""
