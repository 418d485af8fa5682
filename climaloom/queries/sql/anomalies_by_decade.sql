FROM class_counts
