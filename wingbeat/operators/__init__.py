"""Reusable DataFrame operators shared by the reports, jobs and streams."""
