SELECT * EXCLUDE (n_observations) FROM baseline
