"""DataFrame-to-DataFrame operators: conforming, enrichment, KPIs, quality, ranking."""
