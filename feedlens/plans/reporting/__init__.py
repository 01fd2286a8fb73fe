"""Daily KPIs, the morning reports and the tables behind the dashboards."""
