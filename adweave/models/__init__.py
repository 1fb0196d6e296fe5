"""Statistical models of spend, demand and conversions, fitted on the cluster."""
