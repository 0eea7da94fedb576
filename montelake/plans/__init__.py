"""The jobs: estimates, diagnostics, audits, landing and the bronze, silver and serving refresh."""
