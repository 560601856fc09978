"""DataFrame-to-DataFrame operators: catalog enrichment, rating cleanup, co-occurrence, scoring, estimates."""
