"""Data quality reports on excluded or unreliable data and the reasons for it."""
