SELECT *, 100 * count / sum(count) OVER (PARTITION BY decade) AS percentage FROM class_counts
