"""Jobs over table folders: ingest, nightly rollups, dashboard, audits and exports."""
