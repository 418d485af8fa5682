SELECT * EXCLUDE (edition) FROM both_baselines WHERE edition = 'merged'
