"""Reports on data quality, skill demand, salaries and job market trends."""
