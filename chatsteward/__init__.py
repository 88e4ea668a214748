"""Spark jobs for activity reports, badges and data maintenance in team-chat workspaces."""
