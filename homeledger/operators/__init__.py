"""DataFrame-to-DataFrame operators: staging, indicators, marts and their partials, the exact
median, cards, quality checks, message routing, audits and views; DuckDB reference SQL beside them."""
