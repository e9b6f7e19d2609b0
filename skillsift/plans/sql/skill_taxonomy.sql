SELECT term_no, skill, skill_category, n_categories FROM custom_patterns
