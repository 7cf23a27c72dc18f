"""DataFrame-to-DataFrame operators: cleaning, reshaping, indicators, statistics, learning."""
