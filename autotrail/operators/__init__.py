"""DataFrame → DataFrame operators: extraction, merge, reports, maintenance."""
