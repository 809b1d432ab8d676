"""Statistical models of the portfolio. Each aggregates the data in Spark before fitting."""
