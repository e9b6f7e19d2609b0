"""Models for imputing missing values and finding patterns in job postings."""
