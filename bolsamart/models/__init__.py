"""Statistical models of stocks and users, fitted with Spark aggregations."""
