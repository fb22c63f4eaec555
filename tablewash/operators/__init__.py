"""DataFrame transformations: cleaning rules, statistics and reports."""
