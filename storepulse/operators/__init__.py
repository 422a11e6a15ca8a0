"""DataFrame-in, DataFrame-out operators of the store scorecard and its audits."""
