"""Where data comes from and goes to: raw tables, stored tables, landing CSV."""
