"""Complete jobs: loading, quality, scoring, KPI, histories, reports, publishing."""
