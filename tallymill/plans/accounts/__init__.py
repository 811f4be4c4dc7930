"""Account reports: sessions, retention, plans and relationships between accounts."""
