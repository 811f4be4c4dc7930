"""Revenue reports by day, country, campaign, product and account."""
