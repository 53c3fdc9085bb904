"""DataFrame -> DataFrame operators: reports, integration, quality, rules, percentiles."""
