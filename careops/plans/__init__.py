"""Composed jobs: the warehouse build, reports, dashboard, patient views and intake."""
