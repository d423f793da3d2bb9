"""Order-line operators: lookups, screening, enrichment, routing, flattening,
status, totals, data-quality checks, sketches and partner documents."""
