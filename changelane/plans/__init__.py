"""The hiring-analytics pipeline built from changelane operators."""
