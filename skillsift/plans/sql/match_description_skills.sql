SELECT id, skill, skill_category FROM description_skills
