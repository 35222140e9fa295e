"""Models fitted to a star schema: identities, weights, forecasts, trends, segments and alerts."""
