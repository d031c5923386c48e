"""Domain relations, reports, dashboard views, diagnostics and the refresh."""
