"""DataFrame-to-DataFrame operators: reshaping, staging, growth windows, medians, peer ranks,
benchmark, spread, quality checks and dashboard datasets."""
