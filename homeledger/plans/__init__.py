"""Jobs over a data folder, stored tables, refresh with the quality gate, incremental refresh and
the daily pipeline."""
