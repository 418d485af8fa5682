FROM baseline
