"""Statistical models of expenses: classifiers, peer groups, trends and anomaly scores."""
